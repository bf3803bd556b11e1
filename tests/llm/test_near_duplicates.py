"""Fingerprints, links and components against direct evaluation."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm.components import connected_components
from tickframe.llm.near_duplicates import linked_fingerprints, near_duplicates
from tickframe.llm.xxh64 import xxh64


def fingerprint(text: str, shingle: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), seed=42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_hash_equals_the_library():
    rng = random.Random(3)
    data = rng.randbytes(4000)
    spans = [(a, min(4000, a + n)) for n in range(150) for a in rng.sample(range(4000), 3)]
    starts, ends = (np.array(x) for x in zip(*spans, strict=True))
    for seed in (0, 42):
        got = xxh64(np.frombuffer(data, np.uint8), starts, ends, seed)
        assert got.tolist() == [xxhash.xxh64_intdigest(data[a:b], seed=seed) for a, b in spans]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = [(k, k + 1) for k in range(100, 160)]
    links = [*chain, (7, 7), (200, 3), (200, 90), (90, 3), *((500, k) for k in range(501, 520)), *chain[:5]]
    rng.shuffle(links)
    nodes = sorted({n for link in links if link[0] != link[1] for n in link})
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components([link for link in links if link[0] != link[1]], nodes)


def test_no_link_is_lost_whatever_the_group_size(spark):
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:12]:
        for _ in range(25):  # drifting copies: chains that only neighbours link
            base ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(base)
    prints = sorted(prints)
    close = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(close, list(range(len(prints))))
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    frame = spark.createDataFrame(rows, "node long, fingerprint long")
    for block in (4096, 5):
        links = [tuple(r) for r in linked_fingerprints(frame, 4, block).collect()]
        assert {tuple(sorted(link)) for link in links} <= {tuple(sorted(link)) for link in close}
        assert components(links, list(range(len(prints)))) == want


def test_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(ODD_TEXTS)
    texts = dict(ODD_TEXTS)
    for row in got:
        assert row.fingerprint % (1 << 64) == fingerprint(texts[row.doc_id] or "", 4)
    by_key = {row.doc_id: row.component_id for row in got}
    assert by_key[1] == by_key[5] == 1 and by_key[2] == by_key[3] == by_key[4] == 2
    assert near_duplicates(no_docs).count() == 0
