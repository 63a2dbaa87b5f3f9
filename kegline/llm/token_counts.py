"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pieces into which such a tokenizer splits a text are tokens as they stand.
Which vocabulary strings those are is proved once, by encoding each alone; they
are then counted by a look-up, and only the other pieces are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kegline.llm.splitting import splitter

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1 << 20  # pieces whose merged length a worker remembers; then it starts afresh
REMEMBERED_CHARS = 64  # longer ones are merged whenever they come


class TokenCounter:
    """Counts tokens as the vocabulary's own library would, by whole-token look-ups first."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(definition)
        pre = spec["pre_tokenizer"] or {}
        special = spec["added_tokens"]
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special)
        if pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"] or spec["normalizer"] or not plain:
            raise ValueError("only byte-level vocabularies with plain special tokens and no normaliser are supported")
        self.pieces = splitter(PIECE)
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.whole = dict.fromkeys(self._whole_tokens(), 1)
        self.merged: dict[str, int] = {}

    def _whole_tokens(self) -> list[str]:
        """Vocabulary strings that encode alone as one token."""
        ids = range(self.tokenizer.get_vocab_size())
        strings = [x for x in self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=True) if x and "�" not in x]
        found = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        return [x for x, e in zip(strings, found) if len(e.ids) == 1 and self.pieces(x) == [x]]

    def _merge(self, pieces: list[str]) -> None:
        """Remembers the lengths of pieces that are words behind a space, encoded as
        one text for each few thousand, as long as it splits into them again."""
        for at in range(0, len(pieces), 1 << 12):
            group = pieces[at : at + (1 << 12)]
            encoded = self.tokenizer.encode("".join(group), add_special_tokens=False)
            lengths = np.bincount(np.array(encoded.word_ids, np.int64))
            if self.pieces("".join(group)) == group and len(lengths) == len(group):
                self.merged |= zip(group, lengths.tolist())

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special string counts as one."""
        out, waiting = [], []
        for k, text in enumerate(texts):
            special = 0
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                special = len(parts) - 1
            pieces = self.pieces(text) if len(parts) == 1 else list(chain.from_iterable(map(self.pieces, parts)))
            lengths = list(map(self.whole.get, pieces))
            missing = lengths.count(None)
            out.append(special + len(pieces) - missing)
            if missing:
                rest = [p for p, n in zip(pieces, lengths) if n is None]
                waiting.append((k, rest))
        unseen = list({p for _, rest in waiting for p in rest} - self.merged.keys())
        self._merge([p for p in unseen if p[0] == " " and p[1:].isalpha()])
        alone = [p for p in unseen if p not in self.merged]
        self.merged |= zip(alone, (len(e.ids) for e in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)))
        for k, rest in waiting:
            out[k] += sum(map(self.merged.__getitem__, rest))
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        else:
            for piece in unseen:
                if len(piece) > REMEMBERED_CHARS:
                    del self.merged[piece]
        return out


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    """One counter for each Python worker, which keeps it from task to task."""
    return TokenCounter(definition)


def text_groups(column: pa.Array, limit: int = 4 << 20) -> Iterator[list[str]]:
    """The texts of a string column in groups of about ``limit`` bytes; null is empty."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start = total = 0
    for k, size in enumerate(sizes):
        total += size
        if total >= limit or k + 1 == len(sizes):
            yield [t or "" for t in column[start : k + 1].to_pylist()]
            start, total = k + 1, 0


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """The number of tokens of each text under the vocabulary file ``vocabulary``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens (without begin or
    end marks) and over_limit (more than ``limit`` tokens). A NULL text counts as
    empty, with 0 tokens. The file, of a few MB, is read once and sent along."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            tokens = [n for texts in text_groups(batch.column(1)) for n in counter.counts(texts)]
            counted = pa.array(tokens, pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, counted, pc.greater(counted, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
