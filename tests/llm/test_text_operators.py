"""Packing, toxicity, quality rules and decontamination on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm import arrays, quality
from tickframe.llm.decontamination import MASKS, WINDOW, contaminated
from tickframe.llm.packing import best_fit, pack_documents, packed_documents, whole_sequences
from tickframe.llm.quality import count_grams, kneser_ney, quality_rules
from tickframe.llm.toxicity import score, toxic_sentences, train

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXT = "doc_id long, text string"


def prose(rng: random.Random, n: int, words: str = "the river ran past old mills and quiet towns under grey skies") -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


def test_packing_fills_sequences_without_gaps():
    rng = random.Random(0)
    for capacity in (16, 100, 2048):
        lengths = Counter(min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(20_000))
        held: dict[int, list[tuple[int, int]]] = {}
        for length, first, last, sequence, offset in best_fit(dict(lengths), capacity):
            for k in range(last - first + 1):
                held.setdefault(sequence + k, []).append((offset, length))
        assert Counter(n for pieces in held.values() for _, n in pieces) == lengths
        for pieces in held.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        assert len(held) <= 1.01 * sum(n * c for n, c in lengths.items()) / capacity + 1


def test_packed_pieces_hold_every_token(odd_docs, no_docs):
    library = Tokenizer.from_file(BYTES)
    rows = pack_documents(odd_docs, BYTES, capacity=64).collect()
    want = []
    for key, text in ODD_TEXTS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        stops = [*range(len(ids), 0, -64)][::-1]
        want += [(key, k, max(0, stop - 64), stop - max(0, stop - 64), ids[max(0, stop - 64):stop].tobytes())
                 for k, stop in enumerate(stops)]
    assert Counter((*tuple(r)[:4], bytes(r.ids)) for r in rows) == Counter(want)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64
    assert pack_documents(no_docs, BYTES).count() == 0


def test_whole_sequences_give_every_document_back(odd_docs, no_docs):
    library = Tokenizer.from_file(BYTES)
    sequences = whole_sequences(pack_documents(odd_docs, BYTES, capacity=4096)).collect()
    held = []
    for row in sequences:
        ids = np.frombuffer(bytes(row.ids), "<u4")
        assert len(ids) == row.n_tokens == sum(row.lengths) <= 4096
        stops = np.cumsum(row.lengths)
        held += [(key, ids[stop - n:stop].tobytes()) for key, n, stop in zip(row.doc_ids, row.lengths, stops, strict=True)]
    assert Counter(held) == Counter((key, np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
                                    for key, text in ODD_TEXTS)
    assert whole_sequences(pack_documents(no_docs, BYTES)).count() == 0


def test_placing_pieces_moves_no_token_ids(odd_docs):
    plan = pack_documents(odd_docs, BYTES)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k, line in enumerate(plan) if "token_pieces" in line)
    depth, above = plan[scan].index("FileScan"), []
    for line in plan[scan - 1::-1]:  # the steps that the ids pass through
        step = re.search("[A-Z]", line)
        if step and step.start() < depth:
            depth = step.start()
            above.append(line[depth:])
    assert any("Join" in step for step in above) and not any(step.startswith("Exchange") for step in above)


def test_listed_pieces_carry_checksums_of_their_ids(spark, odd_docs, scratch_dir):
    odd_docs.write.parquet(os.path.join(scratch_dir, "packing", "documents.parquet"))
    library = Tokenizer.from_file(BYTES)
    rows = {r.doc_id: r for r in packed_documents(spark, os.path.join(scratch_dir, "packing")).where("length < 2048 AND piece = 0").collect()}
    ids = np.array([*library.encode(ODD_TEXTS[0][1], add_special_tokens=False).ids, 0], "<u4")
    assert rows[1].ids_crc32 == zlib.crc32(ids.tobytes())
    assert list(rows[1].asDict()) == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows, labels = [], []
    for key in range(300):  # "blarg" and "Zonk" stand for insults
        sentences = [prose(rng, 8).capitalize() for _ in range(6)]
        if key % 3 == 0:
            sentences[rng.randrange(6)] += rng.choice([" you blarg", " total Zonk indeed"])
        rows.append((key, ". ".join(sentences) + "."))
        labels.append((key, int(key % 3 == 0)))
    docs, known = spark.createDataFrame(rows, TEXT), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train(docs, known.where("doc_id < 200"))
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert all((got[key] >= 0.5) == (key % 3 == 0) for key in range(300))
    found = toxic_sentences(docs, model).collect()
    assert {r.doc_id for r in found} == set(range(0, 300, 3)) and all(re.search("blarg|Zonk", r.sentence) for r in found)
    assert all(0 <= r.score < 0.5 for r in score(odd_docs, model).collect())
    assert score(no_docs, train(no_docs, known)).count() == 0


def test_base_rules_equal_their_definitions(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(0, 60), "a bb cé #d *$ e|f\n g\nh \n") for _ in range(60)]
    texts += ["one two three four five six seven eight " * 4, "x\nx\n \n \nx", None, ""]
    rows = [(k, t, rng.choice(["en", None])) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, f"{TEXT}, lang string")).collect()}
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def padded_grams(text: bytes, order: int) -> list[bytes]:
    text = b"\xff" * (order - 1) + text
    return [text[k:k + order] for k in range(len(text) - order + 1)]


def chance(levels: list[Counter], gram: bytes) -> float:
    """Modified Kneser-Ney probability of the last byte, straight from its definition."""
    if not gram:
        return 1 / 256
    level = levels[len(gram) - 1]
    n = [max(1, sum(c == x for c in level.values())) for x in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])

    def discount(count: int) -> float:
        k = min(count, 3)
        return min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), 0.95 * count)

    after = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
    lower = chance(levels, gram[1:])
    if not after:
        return lower
    own = after[gram] - discount(after[gram]) if gram in after else 0.0
    return (own + sum(map(discount, after.values())) * lower) / sum(after.values())


def test_language_model_sums_to_one_and_noise_leaves_the_band(spark, no_docs):
    rng = random.Random(8)
    rows = [(k, prose(rng, 60), "en") for k in range(150)]
    rows += [(900, "".join(rng.choice("qxzjkvwq  ") for _ in range(400)), "en")]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, f"{TEXT}, lang string"), most_repeated=100).collect()}
    assert not got[900].kept and sum(got[k].kept for k in range(150)) >= 149
    texts = ["Ab aB é1 é2", "ab ab\tAB è1", "a", "", "Ab aB é1 é2 #|"]
    levels = [Counter(k for t in texts for k in padded_grams(t.encode(), 5))]
    for _ in range(4):
        levels.insert(0, Counter(gram[1:] for gram in levels[0]))
    got = {r.gram.to_bytes(5, "big"): r for r in kneser_ney(count_grams(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()}
    assert {gram: r["count"] for gram, r in got.items()} == levels[-1]
    for gram, row in got.items():
        every = [chance(levels, gram[:-1] + bytes([k])) for k in range(256)]
        assert abs(sum(every) - 1) < 1e-6 and abs(np.exp(row.log) - every[gram[-1]]) < 1e-9
    assert quality_rules(no_docs).count() == 0


def test_perplexity_does_not_depend_on_which_ngrams_the_tasks_hold(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(k % 30, prose(rng, k, "Été ÉTÉ 12 21 <a> |a| the old mill"), "en") for k in range(40)] + [(None, None, None), (3, " \n x  ", "en")]
    docs = spark.createDataFrame(rows, f"{TEXT}, lang string").coalesce(2)
    results = []
    for most in (1 << 18, 60, 0):
        monkeypatch.setattr(quality.commonest, "__defaults__", (most,))
        found = quality_rules(docs).select("doc_id", "n_words", "log_perplexity", "error", "kept").collect()
        results.append(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id, r.n_words)))
    for one, *others in zip(*results, strict=True):
        assert (one.log_perplexity is None) == (one.n_words == 0)
        for other in others:
            assert (one.doc_id, one.n_words, one.kept) == (other.doc_id, other.n_words, other.kept)
            np.testing.assert_allclose(np.array(one[2:4], float), np.array(other[2:4], float), rtol=1e-6, atol=1e-6)


def test_every_overlap_with_a_fifth_of_its_words_changed_shares_a_seed():
    """Bits stand for changed words. Of all stretches without a common seed, keep the
    fewest changes for each last window, and lengthen them word by word."""
    windows, half = np.arange(1 << WINDOW), 1 << (WINDOW - 1)
    kept = [sum(1 << (WINDOW - 1 - int(k)) for k in mask) for mask in MASKS]
    missed = np.all([windows & bits > 0 for bits in kept], axis=0)
    fewest = np.where(missed & (windows < half), np.bitwise_count(windows), 1000)
    for length in range(WINDOW, 300):
        assert (5 * fewest[::2].astype(int) > length).all(), length  # an overlap ends with an equal word
        before = fewest.reshape(2, half).min(axis=0)
        fewest = np.where(missed, before[windows >> 1] + (windows & 1), 1000)


def test_three_changed_words_of_fifteen_are_found(spark):
    words = [f"w{chr(97 + k)}" for k in range(15)]
    changed = ["other" if k in (4, 7, 10) else word for k, word in enumerate(words)]
    found = contaminated(spark.createDataFrame([(1, " ".join(changed))], TEXT),
                         spark.createDataFrame([(2, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in found] == [(1, 2, 15, 12)]


def test_passages_with_changed_words_are_found(spark, odd_docs, no_docs):
    rng = random.Random(9)
    letters = "abcdefghijklmnop"
    def words(n: int) -> list[str]:
        return ["".join(rng.choice(letters) for _ in range(5)) for _ in range(n)]
    items = [(k, words(30)) for k in range(5)] + [(5, words(6))]
    changed = list(items[1][1])
    for k in (3, 10, 17, 25):
        changed[k] = "changed"
    docs = [(0, words(40) + items[0][1] + words(9)), (1, changed), (2, words(80)), (3, items[2][1][:10] + words(30)),
            (4, items[3][1][5:25]), (5, words(3) + items[5][1] + words(3)), (7, items[5][1][:5]), (6, [w.upper() + "," for w in items[4][1]])]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(9, None)], "item_id long, text string")
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in docs], TEXT)
    for block in (20_000, 2):
        got = {(r.doc_id, r.item_id): r for r in contaminated(frame, benchmark, block=block).collect()}
        assert set(got) == {(0, 0), (1, 1), (4, 3), (5, 5), (6, 4)}
        assert (got[0, 0].start, got[0, 0].end, got[0, 0].n_words) == (240, 419, 30)
        assert got[1, 1].n_equal == 26
    assert contaminated(odd_docs, benchmark).count() == contaminated(no_docs, benchmark).count() == 0
    assert contaminated(frame, benchmark.limit(0)).count() == 0
    assert arrays.sliding_min(np.array([3, 1, 2, 5]), 3).tolist() == [1, 1]
