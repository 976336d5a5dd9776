"""Byte-level BPE as a lazily determinised finite-state transducer.

The encoding of a text's prefix is always the encoding of a shorter prefix plus
one token, and a token sequence is an encoding exactly when each adjacent pair
is one.  After each byte there is thus one last token, and all that later bytes
can depend on is where a token may still be under way: the bytes read of it and
the token before it.  Such a set is a state.  A byte leads to the next state and
puts out the last token there; tokens are final, and are emitted, once no token
under way reaches back over them, so the lookahead is bounded by token lengths.
States and transitions are built when a text first needs them and are shared by
all later texts.

Decoding is a stream too: token bytes pass through an incremental UTF-8 state
machine, which holds back a character's first bytes until the rest arrives.
"""

from __future__ import annotations

import base64
import codecs
import gc
import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import table_path

#: How the published rank files expect a text to be split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Sizes at which a task's caches start afresh; they only save time.
STEP_LIMIT, TEXT_LIMIT = 1_000_000, 200_000
_LOW, _SETTLED, _STATE = (1 << 32) - 1, 1 << 31, (1 << 31) - 1


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_pieces(data: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[bytes]:
    """BPE by its definition: join the adjacent pair of lowest rank, as long as one under ``below`` is left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], math.inf), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes the bytes of one piece; the tables fill up as pieces are read."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # A trie of the tokens: child of (node, byte), and per node its token (or -1) and
        # whether longer tokens go on from it.
        self._child: dict[int, int] = {}
        self._token, self._inner = [-1], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self._inner[node] = True
                below = self._child.setdefault(node << 8 | byte, len(self._token))
                if below == len(self._token):
                    self._token.append(-1)
                    self._inner.append(False)
                node = below
            self._token[node] = rank
        self._pairs: dict[int, bool] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is a tuple of numbers: trie node of a token under way, and above its 32 bits
        # one more than the token before it (0 at the start).
        self._numbers, self._states = {(0,): 0}, [(0,)]
        # (state, byte) to state, above its 31 bits whether no token is under way, then the last token.
        self._next: dict[int, int] = {}

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is put together: each part and the
        rank of the merge that takes it up."""
        if (known := self._edges.get((token, right))) is None:
            data, known = self.tokens[token], []
            if len(data) > 1:
                half = merge_pieces(data, self.ranks, below=token)[-1 if right else 0]
                known = self._edge(self.ranks[half], right)[:-1] + [(half, token)]
            known = known + [(data, math.inf)]
            self._edges[token, right] = known
        return known

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side are the encoding of their bytes.

        They are unless some merge across their border comes before the merges inside them
        that would take up its halves; of equal ranks the one further left comes first.
        """
        if left < 0:
            return True
        if (known := self._pairs.get(left << 32 | right)) is None:
            ends, starts = self._edge(left, True), self._edge(right, False)
            i = j = 0
            while True:
                (a, a_taken), (b, b_taken) = ends[i], starts[j]
                across = self.ranks.get(a + b, math.inf)
                if across < a_taken and across <= b_taken and across < math.inf:
                    known = False
                    break
                if a_taken == b_taken == math.inf:
                    known = True
                    break
                if a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
            self._pairs[left << 32 | right] = known
        return known

    def _step(self, state: int, byte: int) -> int:
        going, last = [], -1
        for way in self._states[state]:
            node = self._child.get((way & _LOW) << 8 | byte)
            if node is None:
                continue
            before = way >> 32
            if self._inner[node]:
                going.append(before << 32 | node)
            if last < 0 and (token := self._token[node]) >= 0 and self._adjacent(before - 1, token):
                last = token
        going.append(last + 1 << 32)
        target = tuple(going)
        number = self._numbers.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        self._next[state << 8 | byte] = out = last << 32 | (len(target) == 1) << 31 | number
        return out

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece."""
        if len(self._next) > STEP_LIMIT:
            self._reset()
        out: list[int] = []
        lasts: list[int] = []
        state, known = 0, self._next.get
        for byte in piece:
            step = known(state << 8 | byte) or self._step(state, byte)
            state = step & _STATE
            lasts.append(step >> 32)
            if step & _SETTLED:
                out += self._settle(lasts)
                lasts = []
        return out + self._settle(lasts) if lasts else out

    def _settle(self, lasts: list[int]) -> list[int]:
        """The tokens of a stretch, found from its end."""
        out, end = [], len(lasts)
        while end:
            out.append(lasts[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes whole texts."""

    def __init__(self, content: bytes):
        self.transducer = Transducer(parse_ranks(content))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Remembered(self._encode_piece)
        self.spaced = _Remembered(lambda word: self._encode_pieces(" " + word))

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        whole = self.transducer.ranks.get(data)
        ids = self.transducer.encode(data) if whole is None else (whole,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        A piece always begins at a space that something other than white space follows, so
        the words behind such spaces are encoded by themselves and remembered.
        """
        if not text:
            return b""
        if _SPACE_RUN(text):
            words = _WORD_STARTS(text)
        else:
            words = text.split(" ")
        return self._encode_pieces(words[0]) + b"".join(map(self.spaced.__getitem__, words[1:]))


class Decoder:
    """Turns ids back into text; needs the tokens only."""

    def __init__(self, content: bytes):
        tokens = {rank: token for token, rank in parse_ranks(content).items()}
        self.token_bytes = np.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], object)

    def decode(self, packed: bytes, chunk: int = 1 << 16) -> str:
        return "".join(self.stream(np.frombuffer(packed[i:i + 4 * chunk], "<u4")
                                   for i in range(0, len(packed), 4 * chunk)))

    def stream(self, batches: Iterable[np.ndarray | list[int]]) -> Iterator[str]:
        """Text of each batch of ids as soon as it is certain; incomplete characters wait.

        Bytes that can't be UTF-8 become the replacement character.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in batches:
            yield machine.decode(b"".join(self.token_bytes[np.asarray(ids, np.int64)].tolist()))
        yield machine.decode(b"", final=True)


_SPACE_RUN = re.compile(r" \s| \Z").search
_WORD_STARTS = re.compile(r" (?=\S)").split


class _Remembered(dict):
    """Packed ids of the strings seen lately; those in use outlast the others."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) > TEXT_LIMIT:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(text)
        if packed is None:
            packed = self.encode(text)
        self[text] = packed
        return packed


class Tokenizer:
    """Column functions for one rank file.

    The file is read where the job is started and reaches the tasks as a
    broadcast variable; it is about a megabyte, whatever the data.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            ranks = spark.sparkContext.broadcast(f.read())

        # Each task has tables of its own and frees them at its end, as Spark keeps the Python process for later work.
        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = Encoder(ranks.value)
            for texts in batches:
                yield texts.map(encoder.encode)
            del encoder
            gc.collect()

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            decoder = Decoder(ranks.value)
            for ids in batches:
                yield ids.map(decoder.decode, na_action="ignore")

        @F.pandas_udf("ids binary, text string")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder, decoder = Encoder(ranks.value), Decoder(ranks.value)
            for texts in batches:
                ids = texts.map(encoder.encode)
                yield pd.DataFrame({"ids": ids, "text": ids.map(decoder.decode)})
            del encoder
            gc.collect()

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def with_ids(self, df: DataFrame, text_col: str, ids_col: str) -> DataFrame:
        """Adds the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

        NULL and empty texts give no ids (empty binary); all else in ``df`` stays as it is.
        """
        return df.withColumn(ids_col, self._encode(F.col(text_col)))

    def with_text(self, df: DataFrame, ids_col: str, text_col: str) -> DataFrame:
        """Adds the text that packed ids stand for; NULL ids give NULL."""
        return df.withColumn(text_col, self._decode(F.col(ids_col)))

    def with_round_trip(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        """Adds a struct of the ids of each text and the text decoded from them, with no text encoded twice."""
        return df.withColumn(out, self._round_trip(F.col(text_col)))


def _tokenizer(spark: SparkSession, tokenizer_dir: str | None) -> Tokenizer:
    return Tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with two more columns: ``token_ids`` (packed ids of ``text``) and ``n_tokens``."""
    coded = _tokenizer(docs.sparkSession, tokenizer_dir).with_ids(docs, "text", "token_ids")
    return coded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    tokenizer = _tokenizer(spark, tokenizer_dir)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    coded = tokenizer.with_round_trip(docs, "text", "coded")
    return coded.select("doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2(F.col("coded.ids"), 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
