"""The operators' results in plain Python, over lists of (doc_id, text)."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile("[^ \t-\r]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def exact_duplicates(docs):
    body = {d: re.sub("[ \t-\r]+", " ", t or "") for d, t in docs}
    groups = defaultdict(list)
    for d, _ in docs:
        groups[body[d]].append(d)
    return {(d, min(groups[b]), len(groups[b]), d == min(groups[b]), sha(b)) for d, b in body.items()}


def secrets(docs):
    out = set()
    for d, t in docs:
        found = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            t or "", re.I | re.A) if len(m[2]) >= 12]
        for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)):
            found += [(kind, m.start(), m.end()) for m in re.finditer(pattern, t or "") if len(m[0]) >= least]
        found.sort(key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        n = Counter(kind for kind, _, _ in found)
        out.add((d, n["assign"], n["access"], n["hex"], sha(",".join(f"{k}:{a}:{b}" for k, a, b in found))))
    return out


def covered(words, size, wanted):
    return {j for i in range(len(words) - size + 1) if wanted(tuple(words[i:i + size]))
            for j in range(i, i + size)}


def quality(docs):
    out = set()
    for d, t in docs:
        words = WORD.findall(t or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        repeats = len(covered(words, 5, lambda w: windows[w] > 1))
        out.add((d, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
                 len(lines) - len(set(lines)), repeats, len(words) < 10 or 100 * repeats > 20 * len(words)))
    return out


def repeated_passages(docs, size):
    texts = [(d, WORD.findall(t or "")) for d, t in docs]
    windows = Counter(tuple(w[i:i + size]) for _, w in texts for i in range(len(w) - size + 1))
    out = []
    for d, words in texts:
        gone = covered(words, size, lambda w: windows[w] > 1)
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return Counter(out)


def simhash(docs, distance=3):
    capitals = {c: c + 32 for c in range(65, 91)}
    prints = []
    for d, t in docs:
        words = WORD.findall((t or "").translate(capitals))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append((d, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    return near_groups(prints, distance)


def near_groups(prints, distance=3):
    group = {d: d for d, _ in prints}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids, values = zip(*sorted(prints))
    values = np.array(values, np.uint64)
    for i, d in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance):
            a, b = root(d), root(ids[i + 1 + int(j)])
            group[max(a, b)] = min(a, b)
    return {(d, f"{v:016x}", root(d)) for d, v in prints}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the pair of lowest rank until none has one."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def stored_ids(docs, tokenizer):
    out, start = set(), 0
    for d, t in sorted(docs):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        out.add((d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out
