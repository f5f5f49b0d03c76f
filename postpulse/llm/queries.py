"""The corpus operators applied to whole tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm import chat, html_text, secrets
from postpulse.llm.decontamination import leaks
from postpulse.llm.language import identify, train
from postpulse.llm.near_duplicates import near_duplicates
from postpulse.llm.packing import pack
from postpulse.llm.pieces import decode, encode
from postpulse.llm.search import search
from postpulse.llm.sharding import assign_shards
from postpulse.llm.topk import top_k


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of near-equal bytes for a training job's readers."""
    placed = assign_shards(_table(spark, folder, "documents"), shards=16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of near-copies among all documents, as fingerprint and component per document."""
    found = near_duplicates(_table(spark, folder, "documents"), words=4, reach=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 best matches by inner product for every twentieth embedding, against all rows."""
    embeddings = _table(spark, folder, "embeddings").filter(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    vectors = embeddings.select("vec_id", F.expr("transform(embedding, x -> cast(floor(64 * cast(x AS double)) AS bigint))").alias("values"))
    asked = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, asked, k=20)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) as training text and report what reading that text back gives."""
    # The table holds whole messages: each row is one event that begins a message.
    seq = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = turns.select("conv_id", seq.alias("seq"), seq.alias("message_id"), F.lit("message").alias("kind"), "role", "text")
    read = chat.render(chat.fold(events)).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("segments")).alias("loss")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat(F.array_join("turns", "\n"), F.lit("\n")), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in all documents, with the long random words that only few sources hold."""
    docs = _table(spark, folder, "documents")
    place = F.array_position(F.array(*map(F.lit, secrets.KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", place.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = secrets.scan(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("all"))
    listed = F.coalesce("all", F.array().cast("array<struct<start:int,place:int,span:string>>"))
    base = F.filter(listed, lambda s: s["place"] <= 3)
    counts = {f"n_{k}": F.size(F.array_remove(F.transform(base, lambda s: s["place"] != F.lit(i)), True)).cast("long") for i, k in enumerate(("assign", "access", "hex"), 1)}
    return docs.select("doc_id").join(found.withColumnRenamed("doc_id", "found_in"), F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id",
        *(c.alias(n) for n, c in counts.items()),
        F.sha2(F.array_join(F.transform(base, lambda s: s["span"]), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(listed, lambda s: s["span"]), ",").alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens, similar documents together."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(_table(spark, folder, "documents"), vocabulary, end_id=2, length=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return html_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find all documents that repeat benchmark items, verbatim or edited."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), least=0.6)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.filter(~held_out), per_language=1000)
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode the ids again, as digests of both."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best by their words."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
