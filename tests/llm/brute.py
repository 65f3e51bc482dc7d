"""Plain restatements of what the text operators return, one text at a time."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, words=4):
    tokens = WORD.findall(lower(text))
    if not tokens:
        return 0
    k = min(words, len(tokens))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + k]).encode(), 42) for i in range(len(tokens) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """Smallest member reachable from each key over ``near`` pairs."""
    found = {}
    for start in sorted(values):
        if start in found:
            continue
        queue = [start]
        found[start] = start
        while queue:
            x = queue.pop()
            for y in values:
                if y not in found and near(values[x], values[y]):
                    found[y] = start
                    queue.append(y)
    return found


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    inside = {j for at in windows.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(inside)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


FOLDED = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def overlap(text, items):
    """Words, words inside repeated windows, and the items with such windows."""
    words = FOLDED.findall(lower(text))
    hit, found = set(), set()
    for item, content in items:
        own = FOLDED.findall(lower(content))
        size = min(10, len(own))
        if size:
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def repeated(texts, span):
    """Removed runs and remaining bytes of each text, by comparing all strings of ``span`` bytes."""
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for i in range(len(d) - span + 1):
            count[d[i : i + span]] = count.get(d[i : i + span], 0) + 1
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - span + 1):
            if count[d[i : i + span]] > 1:
                gone[i : i + span] = b"\x01" * span
        runs = [] if not gone else [i for i in range(len(d)) if gone[i] and (not i or not gone[i - 1])]
        out.append((len(d), sum(gone), len(runs), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def judged(url, rules):
    """Host, path and longest fitting rule of a url."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_proofs(leaves):
    """The root over the leaves and, for each, the siblings on its way up."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            proofs[i] += level[place ^ 1 : (place ^ 1) + 1]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], proofs


def hard_negatives(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    """All (anchor, positive, rank, negative, scores) of ``rows`` (id, vector, label), by sorting every anchor's scores."""
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, y) for i, v, y in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -n) for n, i, y in scored if y != label and low * -p <= 100 * -n <= high * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits, 1)]
    return out


def suffix_tree_scores(texts, train, depth):
    """log10 chance of each text in a suffix tree that is held as one table of contexts."""
    tokens = [(lower(t).encode().split() if t else []) + [b"\n"] for t in texts]
    words = Counter(w for some, learnt in zip(tokens, train) if learnt for w in some)
    total = sum(words.values())
    following = defaultdict(Counter)
    for some, learnt in zip(tokens, train):
        for i in range(len(some) if learnt else 0):
            for size in range(1, min(i, depth) + 1):
                following[tuple(some[i - size : i])][some[i]] += 1
    kept = {}

    def chance(context, word):
        if not context:
            return (words[word] + 1) / (total + len(words) + 1)
        inner = chance(context[1:], word)
        if context not in kept:
            return inner
        n, kinds = sum(following[context].values()), len(following[context])
        return (following[context][word] + kinds * inner) / (n + kinds)

    for context in sorted(following, key=len):
        n = sum(following[context].values())
        gain = sum(c * math.log(c / n / chance(context[1:], w)) for w, c in following[context].items())
        if n > 1 and gain > len(following[context]) * math.log(total):
            kept[context] = True
    return [sum(math.log10(chance(tuple(some[max(0, i - depth) : i]), w)) for i, w in enumerate(some)) for some in tokens]
