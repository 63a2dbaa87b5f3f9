"""BPE encoding by speculation and verification, and decoding, of whole texts.

For a word, greedy longest match proposes tokens. A token sequence is the one
that merging gives exactly if each neighbouring pair of tokens is what merging
gives for the two alone, so the proposal is verified by looking up all pairs at
once. Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kegline.llm.splitting import beyond_latin, splitter
from kegline.llm.token_counts import text_groups

REMEMBERED = 1 << 18  # words that a worker remembers; beyond that, only those that come again
REMEMBERED_PAIRS = 1 << 22  # token pairs that it remembers, of 8 bytes each; then it starts afresh
REMEMBERED_CHARS = 64
TEXTS_AT_ONCE = 1 << 20  # bytes of texts; their words take many times that room
MERGED_AT_ONCE = 256  # words; the library slows down on long texts


class WordEncoder:
    """Encodes words under a vocabulary whose words end in a suffix such as ``</w>``."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or not self.suffix or model["unk_token"] or spec["decoder"]:
            raise ValueError("only BPE vocabularies with a word suffix, no unknown token and no decoder are supported")
        self.ids = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): k for k, pair in enumerate(merges)}
        self.names = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.longest = max(map(len, self.ids))
        self.pairs = np.zeros(0, np.int64)  # known pairs, sorted: twice the pair, plus 1 if it stays apart

    def symbols(self, word: str) -> list[str]:
        return [*word[:-1], word[-1] + self.suffix]

    def merge(self, parts: list[str]) -> list[str]:
        """Merging the pair of the lowest rank, leftmost first, until none is left."""
        parts = list(parts)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, 1 << 60) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            at = ranks.index(best)
            pair = (parts[at], parts[at + 1])
            joined, k = [], 0
            while k < len(parts):
                if k + 1 < len(parts) and (parts[k], parts[k + 1]) == pair:
                    joined.append(parts[k] + parts[k + 1])
                    k += 2
                else:
                    joined.append(parts[k])
                    k += 1
            parts = joined
        return parts

    def propose(self, word: str) -> list[int]:
        """Greedy longest match from the left; only the last token carries the suffix."""
        ids, out, at, end = self.ids, [], 0, len(word)
        whole = word + self.suffix
        while at < end:
            rest = ids.get(whole[at:]) if len(whole) - at <= self.longest else None
            if rest is not None:
                out.append(rest)
                break
            stop = min(end - 1, at + self.longest)
            while stop > at and word[at:stop] not in ids:
                stop -= 1
            if stop == at:
                return []  # left to merging
            out.append(ids[word[at:stop]])
            at = stop
        return out

    def _split(self, token: int) -> list[str]:
        name = self.names[token]
        return self.symbols(name[: -len(self.suffix)]) if name.endswith(self.suffix) and name != self.suffix else list(name)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair (first << 32 | second) as it is."""
        distinct, where = np.unique(pairs, return_inverse=True)
        at = np.searchsorted(self.pairs, distinct * 2)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.pairs)
        known[inside] = self.pairs[at[inside]] >> 1 == distinct[inside]
        if not known.all():
            fresh = distinct[~known]
            tested = []
            for pair in fresh.tolist():
                a, b = pair >> 32, pair & 0xFFFFFFFF
                tested.append(pair * 2 + (self.merge(self._split(a) + self._split(b)) == [self.names[a], self.names[b]]))
            if len(self.pairs) > REMEMBERED_PAIRS:
                self.pairs = self.pairs[:0]
                return self._stay_apart(pairs)
            self.pairs = np.sort(np.concatenate((self.pairs, np.array(tested, np.int64))))
            at = np.searchsorted(self.pairs, distinct * 2)
        return (self.pairs[at] & 1).astype(bool)[where]

    def encode(self, words: list[str], merge_all=None) -> list[list[int]]:
        """Token ids of each non-empty word of byte symbols. ``merge_all`` takes the
        numbers of words to merge and returns their ids, or None for a word it leaves."""
        proposed = list(map(self.propose, words))
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        wrong = lengths == 0
        if len(flat) > 1:
            owner = np.repeat(np.arange(len(words)), lengths)
            inner = owner[1:] == owner[:-1]
            apart = self._stay_apart((flat[:-1] << 32 | flat[1:])[inner])
            wrong[owner[1:][inner][~apart]] = True
        failed = np.flatnonzero(wrong).tolist()
        for k, ids in zip(failed, merge_all(failed) if merge_all else [None] * len(failed)):
            proposed[k] = ids or [self.ids[p] for p in self.merge(self.symbols(words[k]))]
        return proposed


class TextCodec:
    """Encodes whole texts as the vocabulary's library does, and decodes ids again."""

    def __init__(self, definition: str) -> None:
        self.words = WordEncoder(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        steps = (json.loads(definition)["normalizer"] or {}).get("normalizers", [])
        self.lowers = [(s["type"], s.get("pattern"), s.get("content")) for s in steps] == [
            ("NFC", None, None), ("Replace", {"Regex": r"\s+"}, " "), ("Lowercase", None, None)
        ]
        special = json.loads(definition)["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special):
            raise ValueError("only plain special tokens are supported")
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in special}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None
        splits = [p for p in json.loads(definition)["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError("only vocabularies that split words by one pattern are supported")
        self.split = splitter(splits[0]["pattern"]["Regex"])
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        table = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.bytes = {chr(b): c for b, c in table.items()}  # bytes as the vocabulary writes them
        self.table = str.maketrans(self.bytes)
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """Latin texts are composed already, and blanks separate words as they are."""
        return self.split(text.lower() if self.lowers and not beyond_latin(text) else self.normalize(text))

    def _pieces(self, text: str) -> list[str]:
        if self.marks and self.marks.search(text):
            return list(chain.from_iterable([p] if k % 2 else self._words(p) for k, p in enumerate(self.marks.split(text))))
        return self._words(text)

    def _merge(self, words: list[str]) -> list[list[int] | None]:
        """Merges words some at a time, as one text that splits into them again."""
        out: list[list[int] | None] = []
        for at in range(0, len(words), MERGED_AT_ONCE):
            group = words[at : at + MERGED_AT_ONCE]
            text = " ".join(group)
            if self._pieces(text) != group:
                out += [None] * len(group)
                continue
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group))).tolist()
            ids = found.ids  # makes a new list each time
            out += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, without begin and end marks, as little-endian 32-bit integers."""
        pieces = list(map(self._pieces, texts))
        words = set(chain.from_iterable(pieces))
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        known = self.known
        known |= self.special
        fresh = list(words - known.keys())
        spelt = [w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(self.table) for w in fresh]
        found = self.words.encode(spelt, lambda failed: self._merge([fresh[k] for k in failed]))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) * 4
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        known |= zip(fresh, (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())))
        out = [b"".join(map(known.__getitem__, p)) for p in pieces]
        for word in fresh:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` as the library joins them where there is no decoder."""
        return " ".join(map(self.words.names.__getitem__, ids))


@lru_cache(1)
def _codec(definition: str) -> TextCodec:
    """One codec for each Python worker, which keeps it from task to task."""
    return TextCodec(definition)


def encode_texts(docs: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Token ids of each text under the vocabulary file ``vocabulary``, and their decoding.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: doc_id, n_tokens and ids; with ``digests``, in place of
    ids, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). A NULL text counts as empty.
    Special strings in a text become their special tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1), TEXTS_AT_ONCE):
                found = codec.encode(texts)
                columns = [batch.column(0)[at : at + len(texts)], pa.array([len(x) // 4 for x in found], pa.int64())]
                at += len(texts)
                if digests:
                    columns.append(pa.array([sha256(x).hexdigest() for x in found]))
                    columns.append(pa.array([sha256(codec.decode(np.frombuffer(x, "<u4").tolist()).encode()).hexdigest() for x in found]))
                else:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in found], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids"])]
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, {result}")
