"""Operator settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import sanitize_text
from tiffin.llm.mixing import MixtureLevel, Mixture, MixtureConfig
from tiffin.llm.tokens import Vocabulary

TRAINING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Embeddings are quantized to multiples of 1/64, and every 20th is used as a query for its 20 nearest neighbours.
EMBEDDING_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

# Default mixture. Unlisted sources fall under the open web domain, and sibling sources are weighted equally.
OPEN_WEB = "web"
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3"),
    "editorial": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {OPEN_WEB: 0.55, "editorial": 0.25, "curated": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "es": 0.16, "fr": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.04
MAX_EPOCHS = 2


def load_training_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used to count tokens for sequences, chat windows and mixtures."""
    return Vocabulary(spark, TRAINING_VOCABULARY, END_ID)


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a token budget equal to the corpus size, allocated by domain, then language, then source."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel(F.coalesce(*domain_cases, F.lit(OPEN_WEB)), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    n_tokens = load_training_vocabulary(docs.sparkSession).document_tokens(
        sanitize_text()
    )
    return Mixture(docs, MixtureConfig(levels, max_epochs=MAX_EPOCHS), n_tokens)
