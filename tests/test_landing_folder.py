"""Real feed files in a folder, loaded at once and as a stream. The files are made up for the test."""

from salesloom.plans.refresh import SOURCE, landing_folder_load
from salesloom.session import new_run_dir
from salesloom.sinks.warehouse import Warehouse
from salesloom.streaming.folder_stream import FolderStream

HEADER = "transaction_id,reseller_id,product_name,quantity,total_amount,order_method,customer_id,city,transaction_date\n"
SALE = '5,1001,"Balm, mild",2,9.50,1,,Perth,2024-06-02\n'
XML = (
    '<transactions><transaction date="20240602" resellerId="1002"><transactionId>7</transactionId><productName>Soap</productName>'
    "<orderMethod>02</orderMethod><quantity>1</quantity><totalAmount>3.0</totalAmount><customer/><createDate>20240602</createDate>"
    "<city>Perth</city></transaction></transactions>"
)
FIRST = {
    "a day/DailySales_20240206_1001.csv": (HEADER + SALE).encode(),
    "DailySales_20240206_1003.csv": (HEADER + SALE.replace(",2,9.50", ",two,9.50")).encode(),
    "DailySales_20240206_1002.xml": XML.encode(),
}
LATER = {
    "b/DailySales_20240206_1001.csv": (HEADER + SALE * 2).replace("mild", "caf\xe9").encode("latin-1"),
    "b/DailySales_20240306_1001.csv": b"",
    "b/DailySales_20240306_1004.csv": b"transaction_id,city\n1,Perth\n",
    "b/DailySales_20240306_1002.xml": XML.encode()[:-9],
    "b/notes.CSV": b"\xff",
}


def put(folder, files):
    for name, data in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)


def test_every_file_has_an_outcome_and_good_ones_are_stored(spark, tmp_path):
    put(tmp_path, FIRST | LATER)
    wh = Warehouse.scratch(spark, "folder")
    got = {r.file_path: (r.format, r.outcome, r.rows_loaded) for r in landing_folder_load(spark, str(tmp_path), wh).collect()}
    assert got == {
        "a day/DailySales_20240206_1001.csv": ("csv", "loaded", 1),
        "DailySales_20240206_1003.csv": ("csv", "failed", 0),
        "DailySales_20240206_1002.xml": ("xml", "loaded", 1),
        "b/DailySales_20240206_1001.csv": ("csv", "loaded", 2),
        "b/DailySales_20240306_1001.csv": ("csv", "failed", 0),
        "b/DailySales_20240306_1004.csv": ("csv", "skipped", 0),
        "b/DailySales_20240306_1002.xml": ("xml", "failed", 0),
        "b/notes.CSV": (None, "ignored", 0),
    }
    assert wh.table(SOURCE, "resellerscsv").count() == 3
    assert wh.table(SOURCE, "resellersxmlextracted").count() == 1


def test_a_restarted_stream_takes_each_file_once(spark, tmp_path):
    root = new_run_dir(spark, "folder-stream")
    for files in (FIRST, LATER, {}):
        put(tmp_path, files)
        stream = FolderStream(spark, str(tmp_path), root)
        stream.run(files_per_batch=2)
    rows = sorted((r.channel, r.reseller_id, r.transaction_id, r.order_method, r.file_path) for r in stream.sales().collect())
    assert rows == [
        ("csv", 1001, 5, "1", "a day/DailySales_20240206_1001.csv"),
        ("csv", 1001, 5, "1", "b/DailySales_20240206_1001.csv"),
        ("csv", 1001, 5, "1", "b/DailySales_20240206_1001.csv"),
        ("xml", 1002, 7, "02", "DailySales_20240206_1002.xml"),
    ]
    assert sorted(map(tuple, stream.rejected().select("file_path", "outcome").collect())) == [
        ("DailySales_20240206_1003.csv", "failed"),
        ("b/DailySales_20240306_1001.csv", "failed"),
        ("b/DailySales_20240306_1002.xml", "failed"),
        ("b/DailySales_20240306_1004.csv", "skipped"),
    ]


def test_a_stream_looks_up_its_files_by_few_tasks(spark, tmp_path):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(setting), []

    class Watched(FolderStream):
        def _process(self, batch, batch_id):
            during.append(int(batch.sparkSession.conf.get(setting)))
            super()._process(batch, batch_id)

    put(tmp_path, FIRST)
    Watched(spark, str(tmp_path), new_run_dir(spark, "folder-stream")).run()
    assert during and max(during) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
