"""Each corpus operator against a plain version, on small texts made up for the test."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from tests.llm import plain
from tokenizers import Tokenizer

from souk.llm import benchmark_overlap, exact_copies, licenses, near_copies, packing, quality, repeats, token_files, tokens, toxicity
from souk.llm.suffix_array import common_prefixes, suffix_array
from souk.session import new_work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
SCHEMA = "doc_id long, text string, words string, shard int, band string"  # the last three clash with names used inside


def _sentence(random_words: random.Random, n: int) -> str:
    return " ".join("".join(random_words.choices("abcdeioué", k=random_words.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Copies, near copies, shared passages, null, empty, one word, no spaces, a long text and a licence."""
    r = random.Random(3)
    base, passage = [_sentence(r, 60) for _ in range(8)], _sentence(r, 40)
    found = base + [base[0], base[0].replace(" ", "\n ", 3), base[1] + " more", "new " + base[1], base[2].upper()]
    found += [None, "", "", " ", "word", "Word", "x" * 300, "ab" * 200, base[3] + " " + passage, passage + base[4]]
    found += [_sentence(r, 9000), f"Under the MIT License. {base[5]} cc-by-nc apache license, version 2", "it's <|endoftext|> DON'T 12 ... 'll"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "w", 1, None) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark, texts):
    """The same with repeated rows and rows without an id."""
    rows = [(k, t, None, None, "b") for k, t in texts.items()]
    return spark.createDataFrame([*rows, *rows[:4], (None, texts[0], "w", 1, "b"), (None, None, None, None, None)], SCHEMA)


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(1)
    for n, letters in ((0, 2), (1, 2), (9, 1), (700, 1), (900, 3), (500, 255)):
        data = r.integers(0, letters, n).astype(np.uint8)
        text = data.tobytes()
        order, rank = suffix_array(data)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:], strict=False)]
        assert common_prefixes(data, order, rank).tolist() == [0, *shared][:n]


def test_repeats(docs, texts):
    assert {r.doc_id: r.kept for r in repeats.remove_repeats(docs).collect()} == plain.without_repeats(texts)


def test_large_shards_are_sorted_in_parts(docs, texts, monkeypatch):
    cut = "".join(t or "" for t in texts.values()).encode()
    data = np.frombuffer((cut * 2)[:40_000], np.uint8)
    counts = np.full(len(data) // 76, 27)
    owners = np.arange(len(counts))[::-1].copy()
    whole = repeats._first_owners(data[: 76 * len(counts)], counts, owners)
    monkeypatch.setattr(repeats, "MAX_BYTES", 5000)
    assert (repeats._first_owners(data[: 76 * len(counts)], counts, owners) == whole).all()


def test_exact_copies(docs, texts):
    want = plain.first_copies(texts)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.mark_copies(docs).collect()} == want
    assert {r.doc_id for r in exact_copies.drop_copies(docs).collect()} == {keep for keep, _ in want.values()}


def test_near_copies(docs, texts):
    assert {r.doc_id: r.component_id for r in near_copies.near_groups(docs).collect()} == plain.near_groups(texts)


def _on_one_template(n_template: int, n_own: int, n_shared: int) -> dict:
    """Texts that are just too different from each other, but for pairs that share a few more words."""
    r = random.Random(5)
    template = _sentence(r, n_template)
    found = [f"{template} {_sentence(r, n_own)}" for _ in range(240)]
    for _ in range(60):
        start = f"{template} {_sentence(r, n_shared)}"
        found += [f"{start} {_sentence(r, n_own - n_shared)}" for _ in range(2)]
    r.shuffle(found)
    return dict(enumerate(found))


def test_near_copies_within_a_large_group_of_similar_texts(spark):
    similar = _on_one_template(150, 26, 2)
    want = plain.near_groups(similar)
    assert 200 < len(set(want.values())) < 360
    rows = near_copies.near_groups(spark.createDataFrame(list(similar.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want


def test_near_copies_of_short_texts_with_many_unlike_candidates(spark):
    similar = _on_one_template(40, 7, 1)
    want = plain.near_groups(similar)
    assert 200 < len(set(want.values())) < 360
    rows = near_copies.near_groups(spark.createDataFrame(list(similar.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want


def test_benchmark_overlap(spark, docs, texts):
    items = {1: texts[3][:200], 2: texts[22], 3: "word", 4: None, 5: "", 6: texts[3][:200]}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap.overlaps(docs, table).collect()}
    assert got == plain.covered_words(texts, items)


def test_licenses(docs, texts):
    for row in licenses.find_licenses(docs).collect():
        places = {label: plain.phrase_places(texts[row.doc_id], phrase) for label, phrase in licenses.PHRASES}
        found = sorted(p for own in places.values() for p in own)
        assert (row.n_base, row.first_word, row.last_word) == (len(found), *((found[0], found[-1]) if found else (None, None)))
        assert row.base_labels == ",".join(sorted(label for label, own in places.items() if own))


@needs_tokenizer
def test_tokens_packing_and_files(spark, docs, texts):
    library = Tokenizer.from_file(TOKENIZER)
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, TOKENIZER).collect()} == {k: len(v) for k, v in ids.items()}
    path = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, TOKENIZER, path)
    back = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in back} == {k: [*v, 2] for k, v in ids.items()}
    assert [r.start for r in back] == [sum(len(ids[j]) + 1 for j in range(r.doc_id)) for r in back]
    ends = {}
    for piece in packing.pack(docs, TOKENIZER).orderBy("sequence_id", "offset").collect():
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 2048 and sum(ends.values()) == sum(len(v) + 1 for v in ids.values())


@needs_tokenizer
def test_new_accented_words_go_through_the_tokenizer_in_one_text():
    """Words made up for the test.  A text for each word would cost twice the time."""
    words = ["".join(random.Random(k).choices("aeiouéßÿÀÇ", k=7)) for k in range(500)]
    library, sizes = Tokenizer.from_file(TOKENIZER), []
    table = tokens.TokenIds(tokens.read_tokenizer(TOKENIZER))

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    table._tokenizer = Counted()
    text = " ".join(words)
    data = np.frombuffer(text.encode(), np.uint8)
    assert table.encode(data, np.array([0, len(data)]))[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) <= 1


def test_token_coder_on_repeats_and_short_segments():
    """Ids made up for the test: a passage that recurs with changes, ids drawn at random, and few ids."""
    r = np.random.default_rng(8)
    passage = np.tile(r.integers(0, 5000, 400), 60)
    passage[r.integers(0, len(passage), 500)] = 7
    for ids in (passage, np.concatenate([passage, r.integers(0, 49_000, 9000)]), np.zeros(5000, int), np.array([3]), np.array([0, 9, 9, 9, 0])):
        payload, sizes, model = token_files.encode_blocks(ids.astype(np.uint32))
        assert np.array_equal(token_files.decode_blocks(payload, sizes, model, len(ids)), ids)
    assert len(token_files.encode_blocks(passage)[0]) < len(passage)


def test_token_coder_needs_no_sort_of_all_ids():
    """Ids drawn at random for the test.  A sort would hold its order and ranks too."""
    ids = np.random.default_rng(5).zipf(1.3, 1_000_000).clip(max=49_000).astype(np.uint32)
    tracemalloc.start()
    payload, sizes, counts = token_files.encode_blocks(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(ids)
    assert np.array_equal(token_files.decode_blocks(payload, sizes, counts, len(ids)), ids)


def test_classifiers_learn_from_a_few_examples(spark):
    r = random.Random(5)
    rows, labels = [], []
    for k in range(400):
        poor, toxic, text = k % 4 == 0, k % 5 == 1, _sentence(r, 50)
        text = "\n".join(f"{w} | {w} |" for w in text.split()) if poor else text
        rows.append((k, text + (" zzgrumpf" if toxic else ""), None, None, None))
        labels.append((k, int(not poor), int(toxic)))
    table, known = spark.createDataFrame([*rows, (999, None, None, None, None)], SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((quality.quality_scores(table, known), 1), (toxicity.toxicity_scores(table, known), 2)):
        unseen = [(x.predicted, labels[x.doc_id][column]) for x in scores.where("held_out and doc_id < 999").collect()]
        assert len(unseen) > 40 and sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
        assert scores.where("score between 0 and 1").count() == 401


def test_filters_keep_columns_of_any_name(spark, texts):
    """Names that clash with those used inside, and names with a dot."""
    names = ["doc_id", "text", "row", "id", "gone", "bad_id", "bad_key", "keep_id", "keep_rows", "text_sha256", "kept", "a.b"]
    docs = spark.createDataFrame([(k, t, *[f"{k}{n}" for n in names[2:]]) for k, t in texts.items()], ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    items, labels = spark.createDataFrame([(1, texts[3])], "item_id int, text string"), spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    groups, hits = plain.near_groups(texts), plain.covered_words(texts, {1: texts[3]})
    wanted = [(exact_copies.drop_copies(docs), {keep for keep, _ in plain.first_copies(texts).values()}),
              (near_copies.drop_near_copies(docs), {k for k in texts if groups[k] == k}),
              (benchmark_overlap.drop_contaminated(docs, items), {k for k, (n, hit, _) in hits.items() if not hit or 20 * hit < n}),
              (quality.drop_poor(docs, labels), set(texts))]
    for kept, want in wanted:
        rows = kept.collect()
        assert kept.columns == names and {r.doc_id for r in rows} == want and len(rows) == len(want)
        assert all(tuple(r)[2:] == tuple(f"{r.doc_id}{n}" for n in names[2:]) for r in rows)


@needs_tokenizer
def test_odd_rows_and_empty_tables(spark, odd_docs, docs):
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, None)], "doc_id long, quality int, toxic int")
    per_row = [repeats.remove_repeats, exact_copies.mark_copies, near_copies.near_groups, licenses.find_licenses,
               lambda d: tokens.token_counts(d, TOKENIZER), lambda d: benchmark_overlap.overlaps(d, items),
               lambda d: quality.quality_scores(d, labels), lambda d: toxicity.toxicity_scores(d, labels)]
    filters = [exact_copies.drop_copies, near_copies.drop_near_copies, lambda d: benchmark_overlap.drop_contaminated(d, items),
               lambda d: quality.drop_poor(d, labels)]
    rows, none = odd_docs.count(), odd_docs.limit(0)
    for work in per_row:
        assert len(work(odd_docs).collect()) == rows and work(none).collect() == []
    for work in filters:
        assert work(odd_docs).columns == odd_docs.columns and work(none).collect() == []
    assert packing.pack(none, TOKENIZER).collect() == []
    assert sum(r.length for r in packing.pack(odd_docs, TOKENIZER).collect() if r.start == 0) > 0
