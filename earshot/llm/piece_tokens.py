"""Token ids of whole texts by a SentencePiece model, and the text that the ids decode to.

No piece of such a vocabulary holds a white-space marker after another
character, so no merge crosses the start of a marked word. Each worker keeps a
table of the distinct marked words it has met, with their ids and decoded text; a
document's ids are its words' ids in order. Most words of a corpus are repeats,
so few are segmented at all.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import load, tokenizer_dir

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
WORD = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
# Distinct words a worker remembers (about 150 MB); beyond that it starts a new table.
TABLE_WORDS = 400_000


class WordTable:
    """Ids (as int32 bytes) and decoded text of each distinct marked word."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", n) for n in names) and self.pieces.encode("a") != self.pieces.encode(" a")
        self._clear()

    def _clear(self) -> None:
        # The library adds a marker before every text but the empty one, so a lone marker is looked up.
        self.ids = {m: np.int32(self.pieces.piece_to_id(MARK)).tobytes() for m in (" ", MARK)}
        self.decoded = {" ": " ", MARK: " "}

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        if not self.by_word:
            ids = self.pieces.encode(texts, num_threads=1)
            return [np.array(x, np.int32).tobytes() for x in ids], [self.pieces.decode(x) for x in ids]
        ids, decoded = [], []
        for text in texts:
            found = WORD.findall(" " + text) if text else []
            if new := list({w for w in found if w not in self.ids}):
                if len(self.ids) + len(new) > TABLE_WORDS:
                    self._clear()
                    new = list(set(found) - self.ids.keys())
                for word, x in zip(new, self.pieces.encode([w[1:] for w in new], num_threads=1)):
                    self.ids[word] = np.array(x, np.int32).tobytes()
                    self.decoded[word] = " " + self.pieces.decode(x)
            ids.append(b"".join(map(self.ids.__getitem__, found)))
            decoded.append("".join(map(self.decoded.__getitem__, found))[1:])
        return ids, decoded


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def encode_and_decode(text: Column, model_path: str) -> Column:
    """Struct of ``ids`` (no begin or end id) and ``decoded``. NULL counts as the empty text, which has no ids.

    The model is read once where the job is built and travels with the function.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, decoded = _table(model).encode(texts.fill_null("").to_pylist())
        at = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encoded.asNondeterministic()(text)


def tokenized(spark: SparkSession, root: str) -> DataFrame:
    model = os.path.join(tokenizer_dir(), MODEL_FILE)
    docs = load(spark, root, "documents").select("doc_id", encode_and_decode(F.col("text"), model).alias("t"))
    return docs.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("t.ids", ","), 256).alias("ids_sha256"),
                       F.sha2("t.decoded", 256).alias("decoded_sha256"))
