"""SentencePiece tokens with varied segmentations that always decode to the same text.

A byte-pair model merges the best-ranked neighbouring pieces first, kept on an agenda.
With merge dropout, each candidate merge is skipped with a given chance when its turn
comes, so the same word is cut in different ways, and a model trained on the tokens sees
more of its vocabulary. Whether a merge is skipped is decided by a keyed hash, not by a random generator:
the same seed gives the same tokens on any machine and after any retry.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus
from lakeward.llm.words import mixed

# Words up to this length are merged many at a time, longer ones by themselves.
SHORT_WORD = 32
CHARACTERS_AT_ONCE = 1 << 21
TEXTS_AT_ONCE = 1_024
NO_MERGE = np.float32(np.inf)
BEYOND = np.iinfo(np.int32).min
ODD = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """Pieces of a byte-pair model with byte fallback, with plain spaces for its space marks."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids, self.ranks, self.bytes = {}, {}, []
        self.byte_ids = [0] * 256
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[3:5], 16)] = number
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                self.bytes.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.ids[text] = number
                self.ranks[text] = -model.get_score(number)
                self.bytes.append(text.encode())
        pairs = sorted((self.ids[text[:k]] << 32 | self.ids[text[k:]], rank, self.ids[text]) for text, rank in self.ranks.items()
                       for k in range(1, len(text)) if text[:k] in self.ids and text[k:] in self.ids)
        self.pairs = np.array([p[0] for p in pairs] + [2 ** 63 - 1], np.int64)
        self.pair_ranks = np.array([p[1] for p in pairs] + [NO_MERGE], np.float32)
        self.pair_pieces = np.array([p[2] for p in pairs] + [0], np.int32)
        # Characters outside the vocabulary are kept as negative numbers until they become bytes.
        self.characters = -1 - np.arange(0x110000, dtype=np.int32)
        for text, number in self.ids.items():
            if len(text) == 1:
                self.characters[ord(text)] = number
        # Merges never reach from a word into the space after it, nor across a character that is in no piece.
        single = "" if any("\n" in text for text in self.ids) else "\n"
        self.units = re.compile(rf" *[^ {single}]+| +" + ("|\n" if single else ""))


class Encoder:
    """Encodes texts with one seed and chance of dropout."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float, seed: int):
        self.vocabulary = vocabulary
        self.seed = np.uint64(seed * int(ODD) % 2 ** 64)
        self.limit = np.uint64(dropout * 2 ** 32)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one. As the model expects, a space is put in front."""
        result, part, size = [], [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= CHARACTERS_AT_ONCE:
                result += self.encode_part(part)
                part, size = [], 0
        return result + self.encode_part(part)

    def encode_part(self, texts: list[str]) -> list[np.ndarray]:
        """Cut texts into words, merge them, and put the texts together again."""
        words = [self.vocabulary.units.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(w) for w in words], np.int64)
        if not counts.sum():
            return [np.zeros(0, np.int32)] * len(texts)
        seen: dict[str, int] = {}
        numbers = np.fromiter((seen.setdefault(word, len(seen)) for word in chain.from_iterable(words)), np.int64, counts.sum())
        distinct = np.array(list(seen), dtype=object)
        ends = np.cumsum(counts)
        if self.limit:
            place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            hashes = np.array([xxhash.xxh3_64_intdigest(text.encode()) for text in texts], np.uint64)
            merged, sizes, at = self.merge(distinct, numbers, mixed(np.repeat(hashes ^ self.seed, counts) + place.astype(np.uint64) * ODD))
        else:
            merged, sizes, at = self.merge(distinct, np.arange(len(distinct)), np.zeros(len(distinct), np.uint64))
            at = at[numbers]
        lengths = sizes[at]
        stops = np.cumsum(lengths)
        source = np.arange(stops[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - (stops - lengths), lengths)
        return np.split(merged[source], np.concatenate(([0], stops))[ends[:-1]])

    def skipped(self, keys: np.ndarray, turn: np.ndarray | np.uint64) -> np.ndarray:
        """Whether occurrences of words skip the candidate merge whose turn it is, by a keyed hash."""
        return mixed(keys ^ turn) >> np.uint64(32) < self.limit

    def merge(self, words: np.ndarray, numbers: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The segmentations that occur, as ids one after another and their sizes, and which of them each occurrence has.

        An occurrence is the number of its word and the key that decides what it skips.
        """
        lengths = np.array([len(w) for w in words])
        kind = np.where(lengths > SHORT_WORD, SHORT_WORD // 4, (lengths - 1) // 4)
        order = np.argsort(kind[numbers].astype(np.int8), kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(kind[numbers], minlength=SHORT_WORD // 4 + 1))[:-1])
        ids, sizes, at, found = [], [], np.empty(len(numbers), np.int64), 0
        row = np.empty(len(words), np.int64)
        for k, group in enumerate(groups[:-1]):
            if len(group):
                members = np.flatnonzero(kind == k)
                row[members] = np.arange(len(members))
                for part, size, which, place in self.merge_together(words[members], lengths[members], row[numbers[group]], keys[group]):
                    at[group[which]] = place + found
                    found += len(size)
                    ids.append(part)
                    sizes.append(size)
        for which in groups[-1]:
            ids.append(self.merge_long(words[numbers[which]], keys[which]))
            sizes.append(np.array([len(ids[-1])]))
            at[which] = found
            found += 1
        return *self.with_bytes(np.concatenate(ids), np.concatenate(sizes)), at

    def candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of merging neighbours; an infinite rank where no piece would result."""
        known = self.vocabulary
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.searchsorted(known.pairs, pair)
        return np.where(known.pairs[at] == pair, known.pair_ranks[at], NO_MERGE), known.pair_pieces[at]

    def merge_together(self, words: np.ndarray, lengths: np.ndarray, rows: np.ndarray,
                       keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The agendas of many words at once: each step takes the best candidate of every word.

        Occurrences of a word share its row until one skips a merge that another makes; then the
        row is doubled. Yields the segmentations that are complete after each step: their ids, their
        sizes, the occurrences that have them, and which of them each has.
        """
        width = int(lengths.max())
        pieces = self.vocabulary.characters[np.array(list(words), dtype=f"U{width}").view(np.uint32).reshape(len(words), width)]
        columns = np.arange(width + 1, dtype=np.int32)
        pieces[columns[:-1] >= lengths[:, None]] = BEYOND
        pieces = np.column_stack((pieces, np.full(len(words), BEYOND, np.int32)))
        ranks, made = self.candidates(pieces[:, :-1], pieces[:, 1:])
        active, turn = np.arange(len(rows)), 0
        while len(active):
            line = np.arange(len(pieces))
            best = ranks.argmin(axis=1)
            ended = ranks[line, best] == NO_MERGE
            if ended.any():
                whole, over = pieces[ended], ended[rows]
                inside = whole != BEYOND
                yield whole[inside], inside.sum(axis=1), active[over], (np.cumsum(ended) - 1)[rows[over]]
                active, rows, keys = active[~over], rows[~over], keys[~over]
            piece = made[line, best]
            # Rows that make their merge come first, then those that skip it.
            if self.limit:
                rows = rows + len(line) * self.skipped(keys, np.uint64(turn))
            turn += 1
            used = np.zeros(2 * len(line), bool)
            used[rows] = True
            rows = (np.cumsum(used) - 1)[rows]
            merging = np.count_nonzero(used[:len(line)])
            source = np.flatnonzero(used) % len(line)
            pieces, ranks, made, best, piece = pieces[source], ranks[source], made[source], best[source], piece[source]
            ranks[np.arange(merging, len(source)), best[merging:]] = NO_MERGE
            # Close the gap that the right-hand piece leaves, and look at the two new pairs.
            line, best = np.arange(merging), best[:merging]
            behind = columns[:-1] > best[:, None]
            for table in (pieces, ranks, made):
                table[:merging, :-1] = np.where(behind[:, :table.shape[1] - 1], table[:merging, 1:], table[:merging, :-1])
            ranks[:merging, -1] = NO_MERGE
            pieces[line, best] = piece[:merging]
            for place in (best, best - 1):
                row = np.flatnonzero((place >= 0) & (place < width))
                place = place[row]
                ranks[row, place], made[row, place] = self.candidates(pieces[row, place], pieces[row, place + 1])

    def merge_long(self, word: str, key: np.uint64) -> np.ndarray:
        """The agenda of one long word, kept as a heap."""
        pieces = self.vocabulary.characters[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        ranks, made = self.candidates(pieces[:-1], pieces[1:])
        found = np.flatnonzero(ranks < NO_MERGE)
        agenda = [(float(ranks[k]), int(k), int(pieces[k]), int(pieces[k + 1]), int(made[k])) for k in found]
        heapify(agenda)
        # Each merge brings at most two new candidates.
        skips = iter(self.skipped(key, np.arange(3 * len(pieces), dtype=np.uint64)).tolist())
        pieces, size = pieces.tolist(), len(pieces)
        after, before, gone = list(range(1, size + 1)), list(range(-1, size - 1)), [False] * size
        while agenda:
            _, left, one, other, piece = heappop(agenda)
            right = after[left]
            if gone[left] or right == size or pieces[left] != one or pieces[right] != other or next(skips):
                continue
            pieces[left], gone[right] = piece, True
            after[left] = following = after[right]
            if following < size:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < size:
                    rank, made_piece = self.candidates(np.array([pieces[a]]), np.array([pieces[b]]))
                    if rank[0] < NO_MERGE:
                        heappush(agenda, (float(rank[0]), a, pieces[a], pieces[b], int(made_piece[0])))
        return np.array([p for p, g in zip(pieces, gone) if not g], np.int32)

    def with_bytes(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are in no piece as UTF-8 bytes."""
        foreign = ids < 0
        if not foreign.any():
            return ids, sizes
        spelled = [[self.vocabulary.byte_ids[b] for b in chr(-1 - i).encode()] for i in ids[foreign].tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[foreign] = [len(s) for s in spelled]
        ids = np.repeat(ids, lengths)
        ids[np.repeat(foreign, lengths)] = list(chain.from_iterable(spelled))
        return ids, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)


def decode(pieces: list[bytes], tokens: np.ndarray | list[int] | None) -> str:
    """The text of a list of tokens, without the space that encoding puts in front."""
    if tokens is None or not len(tokens):
        return ""
    return b"".join([pieces[t] for t in tokens]).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """The rows with ``tokens``, the ids of the text's pieces.

    With a dropout of 0 the tokens are the model's own. Characters that are in no piece
    become bytes, and so does a literal U+2581, which stands for spaces inside the model;
    so every text can be decoded exactly. Null and empty texts have no tokens. Equal
    texts get equal tokens for one seed; another seed cuts words differently. A tokens
    column in the input is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model_file))

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary.value, dropout, seed)
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series(encoder.encode(list(texts[start:start + TEXTS_AT_ONCE])), dtype=object)

    # Spark would encode again for every later use of the column if it took the function for repeatable.
    return docs.withColumn("tokens", encoded.asNondeterministic()(text))


def decode_tokens(rows: DataFrame, model_file: str, tokens: str = "tokens", name: str = "text") -> DataFrame:
    """The rows with the decoded text in column ``name``; null and empty tokens give an empty text."""
    pieces = rows.sparkSession.sparkContext.broadcast(PieceVocabulary(model_file).bytes)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            for start in range(0, len(lists), TEXTS_AT_ONCE):
                yield pd.Series([decode(pieces.value, t) for t in lists[start:start + TEXTS_AT_ONCE]], dtype=object)

    return rows.withColumn(name, decoded(tokens))


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's tokens with a tenth of the merges skipped, and whether they decode to its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_corpus(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = decode_tokens(encode_texts(docs, model_file), model_file, name="decoded")
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", (F.col("decoded") == F.col("text")).alias("lossless"))
