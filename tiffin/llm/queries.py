"""Named queries. Each applies one operator to a full table in a data directory and returns row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import settings
from tiffin.llm.corpus import is_held_out, read_table
from tiffin.llm.language import fit_language_profiles
from tiffin.llm.packing import pack_documents
from tiffin.llm.quality import fit_quality_model
from tiffin.llm.search import quantize, top_inner_products
from tiffin.llm.secret_scan import BASE_RULES, find_secrets
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.llm.token_store import TokenStore
from tiffin.llm.tokens import Vocabulary
from tiffin.sources.scratch import new_scratch_path


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate group, which is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token IDs."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        settings.load_training_vocabulary(spark),
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then look each up in the index and return its offset, length and checksum."""
    vocabulary = Vocabulary(spark, settings.STORE_VOCABULARY, settings.END_ID)
    store = TokenStore(spark, new_scratch_path(spark, "tokens")).write(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return store.look_up(store.keys()).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% holdout is excluded from training for an unbiased accuracy estimate."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_profiles(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact inner-product neighbours of every 20th embedding, as ground truth for approximate indexes."""
    vector = quantize(F.col("embedding"), settings.EMBEDDING_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, settings.NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good. Labels in the 20% holdout are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.classify(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per use of a document in the default mixture, with its leaf path, token count and epoch."""
    schedule = settings.build_default_mixture(
        read_table(spark, data_dir, "documents")
    ).schedule()
    return schedule.selectExpr(
        "doc_id",
        "path[0] AS domain",
        "path[1] AS lang",
        "path[2] AS source",
        "n_tokens",
        "epoch",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match counts and digest, along with the spans of all its matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
