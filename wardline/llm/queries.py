"""The operators applied to a folder of tables, one function of (spark, folder) each.

Where a result is meant for comparing runs, it holds digests of an operator's
output rather than the texts and token ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    byte_bpe,
    conversation_trie,
    hard_negatives,
    license_spans,
    near_duplicates,
    packing,
    quality,
    reply_trees,
    secrets,
    top_k,
    token_store,
    toxicity,
    url_reputation,
)
from wardline.llm.digests import list_digests
from wardline.session import checkpoint_root, new_work_dir
from wardline.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Signals and verdict for every document, to see which text a corpus loses and why."""
    checkpoint_root(spark)
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    signals = [F.col("signals")[name].alias(name) for name in quality.SIGNALS[:5]]
    return judged.select("doc_id", *signals, quality.base_failed().alias("base_failed"), "kept", "quality")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with counts by kind."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    plain = [F.lit(kind) for kind in secrets.KINDS[:3]]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*plain))
    return found.select(
        "doc_id", *map(count, secrets.KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = byte_bpe.encode_documents(read_table(spark, folder, "documents"))
    return tokens.select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded("tokens", byte_bpe.rank_file()), 256).alias("decoded_sha256"),
    )


def learnable_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; a fixed fifth of all ids is held out to measure accuracy."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict for every document, telling which labels were held out."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, learnable_labels(read_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted")
    )


ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's url, by rules and the reputation of its host.

    A page's url ends in the number of the document taken from it, and that
    document's quality label is the page's outcome.
    """
    checkpoint_root(spark)
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})(?:[^/\d][^/]*|/)?$", 1), F.lit("9" * 18)).cast("bigint").alias("doc_id")
    )
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = url_reputation.judge_urls(pages.join(labels, "doc_id", "left"), ALLOWED, BLOCKED)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bound")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document, with the places of the short phrases."""
    found = license_spans.find_notices(read_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the output."""
    checkpoint_root(conversations.sparkSession)
    formatted = reply_trees.format_conversations(reply_trees.thread_messages(conversations))
    turns, learnt = reply_trees.read_turns("formatted"), reply_trees.read_loss("formatted", "loss")
    return formatted.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), learnt.alias("learnt")).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    checkpoint_root(spark)
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def in_steps(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is whole and finite, with ``id`` and ``vector``, which is in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return embeddings.where(finite).withColumns({"id": F.col("vec_id"), "vector": scaled})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors by inner product for every fiftieth vector, in steps of 1/256."""
    vectors = in_steps(read_table(spark, folder, "embeddings"))
    found = top_k.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and a checksum of its ids, as read back from binary files by its key."""
    store = new_work_dir(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_store.write_tokens(docs, store)
    return token_store.read_tokens(docs, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations``, with a digest of those that end there."""
    checkpoint_root(turns.sparkSession)
    trie = conversation_trie.build_trie(turns, conversations)
    ends = list_digests(trie.ends.select(F.col("node").alias("key"), F.col("conv").alias("value")))
    return trie.nodes.join(ends.withColumnRenamed("key", "node"), "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def misleading_vectors(embeddings: DataFrame) -> DataFrame:
    """The hardest negatives of every hundredth vector, for each of its five positives."""
    checkpoint_root(embeddings.sparkSession)
    vectors = in_steps(embeddings)
    return hard_negatives.mine_negatives(vectors, vectors.where("id % 100 = 0"))
