"""Tokenizers, shingle join, quality votes and mixing against plain Python."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations, islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kegline.llm import ngram_join
from kegline.llm.bpe import TextCodec, encode_texts
from kegline.llm.mixing import cycled_weights, mix_sources
from kegline.llm.ngram_join import near_duplicates
from kegline.llm.quality_votes import judge
from kegline.llm.shingles import shingle_sets
from kegline.llm.token_counts import count_tokens

from .conftest import ODD_TEXTS, WORDS

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(odd_docs, no_docs):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in count_tokens(odd_docs, path).collect()}
    for k, text in enumerate(ODD_TEXTS):
        size = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_tokens, found[k].over_limit) == (size, size > 1024)
        assert found[k].n_bytes == len((text or "").encode())
    assert count_tokens(no_docs, path).collect() == []


def test_bpe_equals_the_library_and_decodes(odd_docs, no_docs):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {r.doc_id: r.ids for r in encode_texts(odd_docs, path).collect()}
    digests = {r.doc_id: r for r in encode_texts(odd_docs, path, digests=True).collect()}
    for k, text in enumerate(ODD_TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[k] == expected
        assert digests[k].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        decoded = library.decode(expected, skip_special_tokens=False)
        assert digests[k].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_texts(no_docs, path).collect() == []


def test_bpe_workers_forget_words_that_do_not_come_again():
    codec = TextCodec(Path(VOCABULARIES, "word_bpe_49k.json").read_text(encoding="utf-8"))
    made_up = map("".join, islice(product("abcdefghij", repeat=6), 270_000))
    first = codec.encode(["often " + " ".join(made_up)])[0]
    again = codec.encode(["often anew"])[0]
    assert len(codec.known) < 100 and again[:4] == first[:4] == codec.encode(["often"])[0]


def shingles(text, n):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = WORDS.findall((text or "").translate(lower))
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_comparing_all_pairs(spark, words, percent):
    draw = random.Random(words)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # made-up texts, each with copies that differ in more and more words
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([12, 60, 300]))]
        for edits in range(8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    linked = [
        (a, b) for a, b in combinations(range(len(texts)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_near_duplicates_hold_the_keys_of_few_texts_at_once():
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(1500)), "text": [f"made up text number {k}" for k in range(1500)]})
    for made in (ngram_join._features(5, 80)([texts]), ngram_join._fragments(5, [0])([texts.select(["text"])])):
        sizes = [batch.num_rows for batch in made]
        assert sum(sizes) == 1500 and max(sizes) <= ngram_join.BATCH


def test_sketches_tell_long_texts_apart():
    made_up = [" ".join(f"{kind}{k}" for k in range(2000)) for kind in "ab"]
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": made_up})
    sets = next(ngram_join._features(5, 80)([texts])).to_pylist()
    apart = sum(((sets[0][f"s{i}"] ^ sets[1][f"s{i}"]) & (1 << 64) - 1).bit_count() for i in range(ngram_join.SKETCH_WORDS))
    assert apart * 180 > 2 * sets[0]["n_shingles"] * 20


def test_shingles_of_many_texts_take_little_room_at_once():
    texts = pa.array([f"made up text {k} " * 200 for k in range(2000)])
    tracemalloc.start()
    assert sum(map(len, shingle_sets(texts, 5))) == 2000 * 4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20


def test_near_duplicates_without_ids_or_with_shared_ones(spark):
    text = [" ".join(f"{kind}{k}" for k in range(100)) for kind in "abc"]
    rows = [(1, text[0]), (None, text[0] + " more"), (2, text[1]), (2, text[2]), (3, text[1] + " more"), (4, text[2] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == Counter([(1, 1), (None, 1), (2, 2), (2, 2), (3, 2), (4, 2)])
    kept = corpus_pipeline.one_of_each(spark, docs.union(docs.limit(1)), "").collect()
    assert sorted(r.text for r in kept) == text


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark, no_docs):
    assert near_duplicates(no_docs).collect() == []
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "A b"), (None, "c")], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == Counter({(3, 3): 2, (None, 3): 1, (None, None): 1})


def test_quality_measures_equal_plain_counts(odd_docs, no_docs):
    found = {r.doc_id: r for r in judge(odd_docs).collect()}
    for k, text in enumerate(ODD_TEXTS):
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert found[k].n_dup_lines == len(lines) - len(set(lines))
        assert 0 <= found[k].quality <= 1
    assert judge(no_docs).collect() == []


def test_votes_find_labelled_junk_and_keep_good_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = judge(spark.read.parquet(f"{root}/documents.parquet")).where("n_words >= 20")
    labels = spark.read.parquet(f"{root}/labels.parquet").withColumnRenamed("quality", "label")
    rows = judged.join(labels, "doc_id").select("label", "quality").collect()
    good = [r.quality >= 0.5 for r in rows if r.label == 1]
    bad = [r.quality < 0.5 for r in rows if r.label == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) >= 0.8 * len(bad)


def test_mix_meets_capped_targets(spark, no_docs):
    draw = random.Random(1)
    rows = [(k, "w " * draw.randrange(1, 60), draw.choice("aabcd") if k % 9 else None) for k in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, " ", "e")], "doc_id long, text string, source string")
    mix = mix_sources(docs, cycled_weights(docs), seed=4).select("source", "mix.*").collect()
    again = mix_sources(docs, cycled_weights(docs), seed=4).select("source", "mix.*").collect()
    assert Counter(mix) == Counter(again) and len(mix) == 902
    size, target, taken = Counter(), {}, Counter()
    for r in mix:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    weight = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    free = [s for s in target if target[s] < 3 * size[s] * (1 - 1e-9)]
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    for s in target:
        assert abs(taken[s] - target[s]) <= 60 and target[s] <= 3 * size[s] + 1e-6
    assert mix_sources(no_docs, cycled_weights(no_docs)).collect() == []
