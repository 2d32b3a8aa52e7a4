"""Byte-level BPE by a sentencepiece model that is built from a table of ranks.

Each token's bytes are written as one printable character per byte, so the
vocabulary becomes sentencepiece pieces; a piece's score is its negative rank,
so the best-scored merge is the one of lowest rank. The model is serialised
directly, without training and with identity normalisation.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_columns, text_slices
from marquee.llm.pretokens import PartEncoder

#: Split pattern of the rank files: each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One letter for each byte, from a block of letters without case or combining forms.
BYTE_LETTERS = "".join(map(chr, range(0x4E00, 0x4F00)))


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; ``path`` may be any that Spark reads."""
    lines = (r.value.split() for r in spark.read.text(path).collect() if r.value.strip())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(dict(enumerate(BYTE_LETTERS))), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBPE:
    """Encoder and decoder over one serialised model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.letters = dict(enumerate(BYTE_LETTERS))
        back = {ord(letter): byte for byte, letter in self.letters.items()}
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size() - 1))
        self.token_bytes = [p.translate(back).encode("latin-1") for p in pieces]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.parts = PartEncoder(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        matches = list(map(self.split, parts))
        distinct = list(set().union(*matches))
        mapped = [t.encode().decode("latin-1").translate(self.letters) for t in distinct]
        ids = dict(zip(distinct, self.processor.encode(mapped, num_threads=1))) if mapped else {}
        return [ids[m[0]] if len(m) == 1 else list(chain.from_iterable(map(ids.__getitem__, m))) for m in matches]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each whole text, without special tokens."""
        return [list(chain.from_iterable(parts)) for parts in self.parts(texts)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, joined."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns per row: the id, ``n_tokens``, ``ids`` (left out unless
    ``with_ids``), ``ids_sha256`` of the decimal ids joined by commas, and
    ``decoded_sha256`` of the decoded bytes. Null text counts as empty, which
    has no tokens. Rows stay apart even if they repeat; other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(build_model(read_ranks(spark, rank_file)))

    def make():
        bpe = ByteBPE(model.value)
        decimal = list(map(str, range(len(bpe.token_bytes))))

        def apply(batch):
            out = {"row_id": batch.column("row_id"), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []} | ({"ids": []} if with_ids else {})
            for rows in text_slices(batch, "text"):
                for ids in bpe.encode([t or "" for t in rows.column("text").to_pylist()]):
                    out["n_tokens"].append(len(ids))
                    out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                    if with_ids:
                        out["ids"].append(ids)
            return out

        return apply

    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    schema = f"row_id {kind}, n_tokens bigint, {'ids array<int>, ' if with_ids else ''}ids_sha256 string, decoded_sha256 string"
    return map_columns(rows, make, schema).withColumnRenamed("row_id", id_col)
