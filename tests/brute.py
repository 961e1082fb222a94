"""Slow, obviously-correct Python versions of record analyses, for small test tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

CIGAR_RE = re.compile(r"^([0-9]+[MIDNSHP=X])+$")
OP_RE = re.compile(r"([0-9]+)([MIDNSHP=X])")


def ops(cigar):
    return [(int(n), op) for n, op in OP_RE.findall(cigar)]


def usable(r, secondary_ok=False):
    return (
        r["rname"] != "*"
        and not r["flag"] & 4
        and (secondary_ok or not r["flag"] & 256)
        and r["cigar"] is not None
        and CIGAR_RE.match(r["cigar"])
    )


def walk(r):
    """Yield (op, len, ref_pos, read_off) for a record (0-based reference)."""
    ref, read = r["pos"] - 1, 0
    for n, op in ops(r["cigar"]):
        yield op, n, ref, read
        if op in "MDN=X":
            ref += n
        if op in "MIS=X":
            read += n


def junctions(rows):
    out = defaultdict(lambda: [0, 0, 0, set(), 0])
    for r in rows:
        if not usable(r):
            continue
        w = list(walk(r))
        segs, cur = [], 0
        for op, n, _, _ in w:
            if op == "N":
                segs.append(cur)
                cur = 0
            elif op in "M=X":
                cur += n
        segs.append(cur)
        xs = [t[5:] for t in r["tags"] if t.startswith("XS:A:")]
        k = 0
        for op, n, ref, _ in w:
            if op == "N":
                key = (r["sample_id"], r["rname"], ref, ref + n)
                e = out[key]
                e[0] += 1
                e[1] = max(e[1], segs[k])
                e[2] = max(e[2], segs[k + 1])
                if xs:
                    e[3].add(xs[0])
                k += 1
    return {
        k: (v[0], v[1], v[2], (next(iter(v[3])) if len(v[3]) == 1 else None)) for k, v in out.items()
    }


def indels(rows):
    out = Counter()
    for r in rows:
        if not usable(r):
            continue
        for op, n, ref, read in walk(r):
            if op == "D":
                out[(r["sample_id"], "deletion", r["rname"], ref, ref + n, None)] += 1
            elif op == "I":
                out[(r["sample_id"], "insertion", r["rname"], ref, ref, r["seq"][read:read + n].upper())] += 1
    return out


def merge(intervals, touching):
    """Merge (start, end, weight) intervals; returns (start, end, count)."""
    res = []
    for s, e, w in sorted(intervals):
        if e <= s:
            continue
        if res and (s < res[-1][1] or (touching and s == res[-1][1])):
            res[-1][1] = max(res[-1][1], e)
            res[-1][2] += w
        else:
            res.append([s, e, w])
    return res


def loci(rows):
    groups = defaultdict(list)
    for r in rows:
        if not usable(r):
            continue
        length = sum(n for n, op in ops(r["cigar"]) if op in "MDN=X")
        groups[(r["sample_id"], r["rname"])].append((r["pos"] - 1, r["pos"] - 1 + length, 1))
    return {(k[0], k[1], s): (e, c) for k, iv in groups.items() for s, e, c in merge(iv, False)}


def islands(rows):
    groups = defaultdict(list)
    for r in rows:
        if not usable(r):
            continue
        for op, n, ref, _ in walk(r):
            if op in "M=X" and n > 0:
                groups[(r["sample_id"], r["rname"])].append((ref, ref + n))
    out = {}
    for k, blocks in groups.items():
        for s, e, _ in merge([(a, b, 1) for a, b in blocks], True):
            depth = Counter()
            for a, b in blocks:
                if a < e and s < b:
                    for x in range(max(a, s), min(b, e)):
                        depth[x] += 1
            out[(k[0], k[1], s)] = (e, max(depth.values()))
    return out
