"""The corpus operators applied to a folder of tables, each with its production settings.

Every function takes the session and the folder, reads whole tables and returns one row for each
document, or for each piece of one. Texts and files that an operator makes are reported by hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import exact, importance, packing, passages, pieces, placement, quality, simhash, token_files, toxicity, weighted
from spendlake.llm.samples import labelled_sample
from spendlake.llm.storage import new_path

#: Labelled documents on which a classifier is fitted, at most about.
SAMPLE_ROWS = 4000
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_tagger(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.Tagger:
    """A tagger learned from the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out())
    return toxicity.fitted(*labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))


def toxic_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and where, to filter a corpus or review it."""
    docs = _documents(spark, sf_dir)
    found = toxicity.scored(docs, toxicity_tagger(spark, docs, sf_dir))
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once passages of 100 bytes that occur earlier are removed."""
    found = passages.without_repeats(_documents(spark, sf_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    out = found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return out


def graded_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of each document, and whether it is good enough to train on."""
    docs = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out())
    return quality.graded(docs, quality.fitted(*labelled_sample(docs, labels, "quality", SAMPLE_ROWS)))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard that each document belongs to, whatever else the corpus holds."""
    return placement.place(_documents(spark, sf_dir), SHARDS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    found = packing.packed(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents' token ids as read back from the compressed files they are written to."""
    path = new_path(spark, "tokens")
    token_files.write_tokens(_documents(spark, sf_dir), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def weighted_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when half of the text does."""
    found = weighted.compared(_documents(spark, sf_dir))
    edited = F.sha2("edited", 256).alias("edited_sha256")
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits at most."""
    found = simhash.near_duplicates(_documents(spark, sf_dir), words_per_shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for the case of A-Z; the newest of each stays."""
    return exact.exact_duplicates(_documents(spark, sf_dir), keep="largest")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number and checksum of each document's pieces, and a hash of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    found = pieces.decoded(pieces.encoded(_documents(spark, sf_dir), model), model)
    return found.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256"))


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quarter of the documents whose words are spread most like those of the benchmark texts."""
    target = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = importance.resampled(_documents(spark, sf_dir), target, percent=25)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
