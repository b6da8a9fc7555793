"""Plain single-machine versions of the corpus operators, to compare the jobs with."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def groups(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def dedupe_lines(docs, min_chars=20, min_docs=3):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(UPPER)

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return out


def simhash(text, words=4):
    found = WORD.findall((text or "").translate(UPPER))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + words]).encode(), 42)
              for i in range(max(1, len(found) - words + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs, bits=4):
    prints = {doc_id: simhash(text) for doc_id, text in docs}
    first = {}
    for doc_id, f in sorted(prints.items()):
        first.setdefault(f, doc_id)
    values = np.array(list(first), np.uint64)
    links = [(first[f], doc_id) for doc_id, f in prints.items()]
    for i, f in enumerate(values):
        links += [(first[int(f)], first[int(values[j])]) for j in np.flatnonzero(np.bitwise_count(values ^ f) <= bits)]
    component = groups(prints, links)
    return {d: (f"{f:016x}", component[d]) for d, f in prints.items()}


def quality_base(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = text.split("\n")
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def dedupe_passages(docs, length=50):
    first = {}
    split = {d: WORD.findall(text or "") for d, text in docs}
    for d in sorted(split, reverse=True):
        for i in range(len(split[d]) - length + 1):
            first[tuple(split[d][i:i + length])] = d
    out = {}
    for d, words in split.items():
        gone = {i + k for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < d
                for k in range(length)}
        out[d] = (len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def near_vectors(rows, threshold=0.98):
    """rows: (vec_id, embedding, label)"""
    links = []
    usable = {}
    for vec_id, vector, label in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], float)
        if label is not None and len(v) and np.isfinite(v).all() and v.any():
            usable[vec_id] = (label, v / np.linalg.norm(v))
    by_label = defaultdict(list)
    for vec_id, (label, v) in usable.items():
        by_label[label, len(v)].append(vec_id)
    for ids in by_label.values():
        m = np.array([usable[i][1] for i in ids])
        links += [(ids[i], ids[j]) for i, j in zip(*np.nonzero(m @ m.T >= threshold)) if i < j]
    component = groups([r[0] for r in rows], links)
    n = Counter(x for link in links for x in link)
    return {r[0]: (n[r[0]], component[r[0]], component[r[0]] == r[0]) for r in rows}


def url_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(UPPER), re.match(r"[^?#]*", rest[len(host):])[0]


def periodic_runs(words, min_periods, min_words):
    """(start, length, smallest period) of every longest periodic stretch."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_words, min_periods * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def merkle_tree(nodes):
    """The top hash over ``nodes``, and each one's siblings (before, after) level by level."""
    paths = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[k:k + 8] for k in range(0, len(level), 8)]
        for run in runs:
            for j, (_, leaves) in enumerate(run):
                for i in leaves:
                    paths[i].append(("".join(h for h, _ in run[:j]), "".join(h for h, _ in run[j + 1:])))
        level = [(sha256("".join(h for h, _ in run)), [i for _, leaves in run for i in leaves]) for run in runs]
    return level[0][0], paths


def merkle_manifest(rows):
    """rows: (group, key, leaf) -> the same with subroot, root and path, in order."""
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [merkle_tree([leaf for _, _, leaf in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))]) for g in names]
    root, above = merkle_tree([subroot for subroot, _ in trees])
    return [(g, key, leaf, subroot, root, path + top)
            for g, (subroot, paths), top in zip(names, trees, above)
            for (_, key, leaf), path in zip(sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2])), paths)]


def unigram_scores(docs):
    """docs: (key, text, learns) -> per key: tokens, known ones, learned in all, log10 of the smoothed frequencies."""
    split = [(key, WORD.findall((text or "").translate(UPPER)) + ["\n"], learns) for key, text, learns in docs]
    count = Counter(w for _, words, learns in split if learns for w in words)
    total, kinds = sum(count.values()), len(count)
    return {key: (len(words), sum(count[w] > 0 for w in words), total,
                  sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)) for key, words, _ in split}


def url_rules(rows, min_pages, min_confidence):
    """rows: (url, unwanted) -> the shortest token sets, and the first of those on the same pages, that mean unwanted."""
    pages = [(frozenset(url.split("/")), bad) for url, bad in rows]
    where = defaultdict(list)
    for token in sorted(frozenset().union(*(tokens for tokens, _ in pages))):
        where[tuple(i for i, (tokens, _) in enumerate(pages) if token in tokens)].append(token)
    items = [tokens[0] for tokens in where.values()]
    rules = {}
    for n in range(1, len(items) + 1):
        for chosen in map(frozenset, combinations(items, n)):
            hits = [bad for tokens, bad in pages if chosen <= tokens]
            if sum(hits) >= min_pages and sum(hits) >= min_confidence * len(hits) and not any(r <= chosen for r in rules):
                rules[chosen] = sum(hits) / len(hits)
    return rules
