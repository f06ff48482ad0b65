"""Token ids of a corpus as ORC files.

Rows lie in ascending id order. ORC stores the ids with integer run-length
encoding; row indexes and Bloom filters on the document id let a reader skip
stripes, and stripes can be read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import running_totals, stored

END = 2


# The tokenizer never joins what this pattern separates: white space, and runs of anything else with the one space
# before them. Its white space is Unicode's.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
REMEMBERED = 1_000_000  # pieces whose ids a process remembers
TEXTS = 500  # encoded at once


class Encoder:
    """Encodes whole texts, each different piece of them once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers."""
        # A special token cuts its text apart, spaces around it included, so such a text is one piece.
        texts = [[text] if any(token in text for token in self.special) else PIECES.findall(text) for text in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set(chain.from_iterable(texts)).difference(known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update(zip(new, [array("i", f.ids).tobytes() for f in found]))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in texts]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", order: str = "doc_id") -> None:
    """Write (``doc_id``, ``ids``) of every row to a new folder, in ascending order of ``order``.

    ``tokenizer`` is a file of the tokenizers library with a byte-level BPE, at the same place on every machine. Each row ends in the id ``END``;
    null and empty texts have only that. Repeated rows are written each time.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode, end = _encoder(tokenizer).encode, np.int32(END).tobytes()
        found = []
        for start in range(0, len(texts), TEXTS):
            found += [ids + end for ids in encode([t or "" for t in texts[start : start + TEXTS].to_pylist()])]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    rows = docs.select(docs[order].alias("doc_id"), docs[text].alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.select("doc_id", encoded("text").alias("ids")).write.options(
        **{
            "compression": "snappy",
            "orc.bloom.filter.columns": "doc_id",
            "orc.row.index.stride": "1000",
            "orc.stripe.size": str(64 << 20),
        }
    ).orc(path)


def _crc32(ids: pa.Array) -> pa.Array:
    """The checksum of each row's ids as little-endian 32-bit numbers."""
    flat, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def token_positions(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from rows of token files: ``start`` counts all ids before the row's own."""
    rows = files.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.arrow_udf(_crc32, "bigint")("ids").alias("ids_crc32"))
    placed = running_totals(stored(rows), ["doc_id", "n_tokens", "ids_crc32"], F.col("n_tokens"))
    return placed.select("doc_id", F.col("before").alias("start"), "n_tokens", "ids_crc32")
