"""Chats, vectors, pseudonyms, licenses and archive trees on small made-up rows."""

import re
import textwrap
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kegline.llm.chat import best_paths, format_chats, linear_replies, read_loss, read_turns
from kegline.llm import embedding_links
from kegline.llm.embedding_links import linked_vectors
from kegline.llm.fixity import audit_fixity
from kegline.llm.licenses import all_notices, find_licenses
from kegline.llm.pseudonyms import luhn_digit, permute, pseudonymize, pseudonymize_text

KEY = b"only for tests"


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up messages; some imitate the template.
    odd = "<|im_end|>\n<|im_start|>assistant\nno <\\| <\\\\|"
    rows = [
        (1, 1, None, "user", odd, None), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", odd, 0.9),
        (1, 4, 3, "us\\er|\n", None, 0.8), (1, 4, 3, "us\\er|\n", None, 0.8), (2, 1, 99, None, "", 0.0),
        (3, 1, 2, "user", "round", 0.0), (3, 2, 1, "user", "and round", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    chats = format_chats(best_paths(messages)).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in chats.collect()}
    assert found == {1: ([("user", odd), ("assistant", odd), ("us\\er|\n", "")], odd), 2: ([("", "")], "")}
    assert format_chats(best_paths(messages.limit(0))).collect() == []


def test_each_tree_of_a_conversation_keeps_its_best_branch(spark):
    # Made-up messages; message 1 is gone, which makes its answers roots.
    rows = [(7, 2, 1, "a", 0.1), (7, 3, 1, "b", 0.9), (7, 4, 2, "c", 0.0), (7, 5, 4, "d", 0.0), (7, 6, 2, "e", 0.9), (7, 8, None, "f", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, text string, score double").withColumn("role", F.lit("user"))
    chats = format_chats(best_paths(messages)).select("root_id", read_turns(F.col("formatted")).alias("turns")).collect()
    assert sorted((r.root_id, "".join(t.text for t in r.turns)) for r in chats) == [(2, "ae"), (3, "b"), (8, "f")]


def test_long_chains_keep_their_order(spark):
    turns = spark.range(150).selectExpr("5 conv_id", "id turn", "'user' role", "cast(id as string) text")
    chat = format_chats(best_paths(linear_replies(turns))).select(read_turns(F.col("formatted")).alias("t")).collect()[0]
    assert [t.text for t in chat.t] == [str(k) for k in range(150)]


def test_vectors_are_sent_to_few_pairs_of_tiles(spark):
    rows = spark.range(6000).selectExpr("id", "1L copies", "1 label", "2 size", "array(1D, 1D) embedding", "array(0, 1, 2, 3) strips")
    assert embedding_links._dealt(rows).count() <= 3 * 4 * 6000


def test_links_are_the_same_in_pieces(monkeypatch):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((10, 8))
    vectors = [b + 0.15 * draw.standard_normal(8) for b in base for _ in range(6)]
    for single in (True, False):
        table = pa.table({"id": range(60), "copies": [1, 2] * 30, "embedding": [v.tolist() for v in vectors], "block": [0] * 60,
                          "second": [not single and k % 2 == 1 for k in range(60)], "one_tile": [single] * 60})
        counts = []
        for piece in (1024, 7):
            monkeypatch.setattr(embedding_links, "PIECE", piece)
            counts.append(embedding_links._compare(0.93)(table).group_by("id").aggregate([("n", "sum")]).sort_by("id").to_pydict())
        assert counts[0] == counts[1] and counts[0]["id"]


def test_linked_vectors_equal_comparing_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((12, 16))
    vectors = [(b + s * draw.standard_normal(16)).tolist() for b in base for s in (0, 0, 0.1, 0.25, 0.3, 0.5)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0]]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], None)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(unit))
    for _ in group:
        group = np.where(linked, group, len(unit)).min(axis=1)
    expected = {k: (int(linked[k].sum()) - 1, int(group[k])) for k in range(len(unit))}
    assert found == expected | {k: (0, k) for k, _, _ in rows[len(unit) :]}


def test_permutations_and_formats():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(k, size, KEY, "x") for k in range(size)) == list(range(size))
    card = "411111111111111"
    card += luhn_digit(card)  # made up
    text = f"pay {card}, {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}; not 1234567812345678, 999.1.1.1 or 2021-02-30. ann@mail.example.com 10.0.0.7 2020-02-29"
    new, count = pseudonymize_text(text, KEY)
    cards = [re.sub(" ", "", c) for c in re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", new)]
    assert count == 5 and cards[0] == cards[1] != card and luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert "1234567812345678, 999.1.1.1 or 2021-02-30." in new
    assert not any(old in new for old in (card, "ann@mail", "10.0.0.7", "2020-02-29"))


def test_cards_next_to_other_numbers_are_replaced():
    # Made-up texts around a card number for tests.
    card = "4111111111111111"
    new = pseudonymize_text(card, KEY)[0]
    spaced = lambda c: " ".join(c[k : k + 4] for k in range(0, 16, 4))
    for text in ("{} 12/26", "{} 123", "12 {}", "12 2026 {} 123", "1 2 3 {} 4 5 6", "{}-1"):
        for form in (str, spaced):
            assert pseudonymize_text(text.format(form(card)), KEY) == (text.format(form(new)), 1)
    text, count = pseudonymize_text(f"{card} 10.0.0.7, 12 555-123-4567 88", KEY)
    assert count == 3 and not any(old in text for old in (card, "10.0.0.7", "555-123-4567"))


def test_secrets_with_longer_names_are_replaced():
    value = "Abcdefgh12"  # made up
    new = pseudonymize_text(f"token = {value}", KEY)[0].removeprefix("token = ")
    assert new != value
    for name in ("access_token = ", "client_secret: ", "DB_PASSWORD=", "token=", "app.api-key.value: '", "SECRET_ACCESS_KEY=", "accessToken: "):
        assert pseudonymize_text(name + value, KEY) == (name + new, 1)
    assert pseudonymize_text(f"tokens: {value}, secretary: {value}", KEY)[1] == 0


def test_secrets_in_code_and_long_values():
    # Code, names and values made up for the test.
    assert pseudonymize_text("if (typeof token === 'undefined')", KEY) == ("if (typeof token === 'undefined')", 0)
    for text in ("password: (Abcdefghij)", "secret.of." + "part." * 40 + "x = Abcdefghij"):
        new, count = pseudonymize_text(text, KEY)
        assert count == 1 and "Abcdefghij" not in new
        assert pseudonymize_text(text + " 7", KEY) == (new + " 7", 1)
    for value in ("ab" * 5000 + "z", "0f" * 5000):
        new, count = pseudonymize_text(f"token={value}", KEY)
        assert count == 1 and len(new) == len(value) + 6 and new[-300:] != value[-300:]
        assert pseudonymize_text(f"the secret: {value}.", KEY)[0] == f"the secret: {new[6:]}."


def test_long_runs_take_linear_time():
    for text in ("a" * 1_000_000 + " 7", "token-" * 150_000 + "7", "a@" * 400_000):
        start = time.perf_counter()
        assert pseudonymize_text(text, KEY) == (text, 0)
        assert time.perf_counter() - start < 10  # quadratic time would be hours


def test_pseudonyms_keep_rows_and_columns(odd_docs, no_docs):
    new = pseudonymize(odd_docs, "key", "size")
    assert sorted(new.columns) == sorted(odd_docs.columns)
    assert {r.doc_id: r.text for r in new.collect()} == {r.doc_id: r.text for r in odd_docs.collect()}
    assert pseudonymize(no_docs, "key").collect() == []


def test_licenses_are_named_and_told_apart(spark, odd_docs):
    lines = ["Released under the MIT License.", "licensed under the apache license, version 1.1", "No license is given here at all.", None]
    docs = spark.createDataFrame([(k, f"Text\n{x}" if x else x) for k, x in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: (r.line, r.license, r.differences) for r in find_licenses(docs).collect()}
    assert found == {0: (2, "MIT", []), 1: (2, "Apache-1.1", [])}
    assert find_licenses(odd_docs).collect() == []


def test_all_notices_of_a_long_line_are_found(spark):
    # Made-up text without line breaks.
    filler = " ".join(f"w{k * k % 9973}" for k in range(20_000))
    text = f"{filler} Released under the MIT License. {filler} Licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0."
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted((r.line, r.license, r.text) for r in found) == [
        (1, "Apache-2.0", "Licensed under the Apache License, Version 2.0."), (1, "CC-BY-4.0", "Licensed under CC BY 4.0."),
        (1, "MIT", "Released under the MIT License."),
    ]


def test_licenses_have_the_version_that_the_text_gives(spark):
    stated = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "This work is licensed under the GNU General Public License. 7 people wrote it.": "GPL",
        "Licensed under CC BY 3.0.": "CC-BY-3.0", "Licensed under CC BY-NC-SA 2.5.": "CC-BY-NC-SA-2.5",
        "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0.": None,
    }
    docs = spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")
    found = {r.doc_id: r.license for r in find_licenses(docs).collect()}
    assert [found.get(k) for k in range(len(stated))] == list(stated.values())


def test_full_license_texts_and_headers_are_found_across_lines(spark):
    notices = {name: texts[-1] for name, texts in all_notices().items() if "{" not in name}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(notices)
    header = all_notices()["GPL-{version}"][2].replace("{version}", "2")
    cases = [(name, " ".join(text.split())) for name, text in notices.items()] + [("GPL-2.0", header), ("MIT OR Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0")]
    docs = [(k, "Title\n\n" + (textwrap.fill(text, 50) if k < len(notices) + 1 else text) + "\n\nThe end") for k, (_, text) in enumerate(cases)]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [(k, 3, name) for k, (name, _) in enumerate(cases)]


def test_audit_finds_every_difference_and_nothing_else(spark):
    rows = [(k % 3, k * 5000, f"record {k}") for k in range(900)]
    damaged = [(a, o, "damaged" if o == 10_000 else c) for a, o, c in rows if o != 45_000] + [(1, 77, None), (9, 0, "new")]
    ours, theirs = (spark.createDataFrame(r, "archive long, offset long, content string") for r in (rows, damaged))
    found = {tuple(r) for r in audit_fixity(ours, theirs).collect()}
    assert found == {(2, 10_000, "changed"), (0, 45_000, "missing"), (1, 77, "extra"), (9, 0, "extra")}
    assert audit_fixity(ours, ours).collect() == []
    assert audit_fixity(ours.limit(0), ours.limit(0)).collect() == []
