"""Token counts of whole texts, mostly by looking words up.

A byte-pair tokenizer that drops white space treats each word between two
white-space characters alone.  Which strings of its vocabulary encode as one
token is proven once, with the tokenizer itself; words found there count as
one.  Only other words are merged by the tokenizer, and a Python worker remembers
those that it met lately.
"""

from __future__ import annotations

import codecs
import os
from string import punctuation

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.sources.tables import read_table

#: Words that a worker remembers: when half of them are new, older ones that did not come up again are dropped.
MEMO_WORDS = 320_000
#: Byte-level vocabularies spell each byte as a character; some bytes of accented letters have no printable one of their own.
SPELLED = "".join(chr(0x143 if byte == 0xAD else byte + 162 if 0x80 <= byte <= 0xA0 else byte) for byte in range(256))


def tokenizer_source(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    It is read where the job is planned and shipped with the tasks, so executors need no copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def load(source: str):
    """The tokenizer, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(source: str) -> dict[str, int]:
    """Vocabulary strings that encode alone as exactly one token, with its id.

    Candidates are the plain spellings of the vocabulary; each is proven by encoding it.
    """
    tokenizer = load(source)
    spelled = sorted({word.removesuffix("</w>") for word in tokenizer.get_vocab()})
    spelled = [word for word in spelled if word and not any(c.isspace() for c in word)]
    proven = {}
    for k in range(0, len(spelled), 1000):  # what the tokenizer returns is far larger than the ids
        some = spelled[k:k + 1000]
        found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        proven |= {word: code.ids[0] for word, code in zip(some, found) if len(code.ids) == 1}
    return proven


class WordIds(dict):
    """Token ids of single words as packed little-endian 32-bit numbers, by the word's UTF-8 bytes."""

    def __init__(self, source: str, singles: dict[str, int]):
        self.singles = {word.encode(): code.to_bytes(4, "little") for word, code in singles.items()}
        super().__init__(self.singles)
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = load(source)
        self.split = self.tokenizer.model.tokenize
        self.packed = [code.to_bytes(4, "little") for code in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: bytes) -> bytes:
        packed = self.older.get(word) or self.merge(word)
        if len(self) - len(self.singles) >= MEMO_WORDS // 2:
            self.older = dict(self)
            self.clear()
            self.update(self.singles)
        self[word] = packed
        return packed

    def merge(self, word: bytes) -> bytes:
        """The ids of a word that is not in the table."""
        if word.isalpha() and word.islower():
            return self.parts(word.decode())
        text = word.decode()
        bare = text.rstrip(punctuation)
        if bare != text and bare[-1:].lower().isalpha() and "<|" not in text:  # letters and the marks after them are always apart
            return self[bare.encode()] + self[text[len(bare):].encode()]
        lower = text.lower()
        if lower.isalpha() and max(lower) < "\u0250":  # Latin with accents: composed, and never apart
            return self.parts(codecs.charmap_decode(lower.encode(), "strict", SPELLED)[0])
        return b"".join([self.packed[code] for code in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def parts(self, spelled: str) -> bytes:
        """The ids of letters that the tokenizer keeps together, as its vocabulary spells them."""
        return b"".join([self.packed[part.id] for part in self.split(spelled)])

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if b"<|" in text:  # special tokens are spelled in lower case; all else is lower-cased anyway
            parts = text.split()
        elif text.isascii():
            parts = text.lower().split()
        else:  # characters are composed before they are lower-cased, and some capitals compose with less
            parts = [part.lower() if part.isascii() else part for part in text.split()]
        return b"".join(map(self.__getitem__, parts))


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """What tasks need to tokenize; its size is that of the vocabulary.

    A worker keeps a broadcast value between tasks, and with it the memo that ``word_ids`` adds.
    """
    source = tokenizer_source(path)
    return spark.sparkContext.broadcast({"source": source, "singles": single_tokens(source)})


def word_ids(shared: Broadcast) -> WordIds:
    """This Python worker's memo."""
    held = shared.value
    if "memo" not in held:
        held["memo"] = WordIds(held["source"], held["singles"])
    return held["memo"]


def count_tokens(text: Column, shared: Broadcast) -> Column:
    """Number of tokens of each text without added special tokens; null counts as empty.

    Strings of special tokens inside a text are read as the tokenizer does by default.
    """
    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        ids = word_ids(shared)
        return pa.array([len(ids.of(value.as_buffer().to_pybytes())) // 4 if value.is_valid else 0
                         for value in column], pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, root: str, limit: int = 2048,
                          tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(F.col("text"), share_tokenizer(spark, tokenizer)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
