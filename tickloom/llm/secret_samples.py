"""Generate synthetic training data for the secret scanner when no labelled data is available."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    xxhash64,
)

from tickloom.llm.corpus import sample_by_hash, or_empty

# Common key encodings: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)
# Words commonly used in code identifiers and paths.
IDENTIFIER_WORDS = """
    abstract access account adapter address analysis application archive array async attribute
    authentication background backup batch block bucket buffer build button cache callback change
    channel check child class click client close cluster column command component config connection
    content context controller copy create current customer database debug default delete deploy
    description development directory display document download dynamic element empty encode engine
    environment error event example exception execute export extension factory field file filter
    first folder format frame function generate get global graph group handler header height helper
    history http image implementation import index information input instance interface internal
    invalid item job json key label layout length level library limit link list load local logger
    manager mapping maximum memory message method model module name network node notification number
    object offset option output package page parameter parser password path policy pool process
    product project property provider public query queue reader record release remove report
    repository request resource response result retry schema search security server service session
    setting shared source start state static storage stream string support switch sync system table
    task template test thread timeout token update user value version view weight widget window with
    worker write zone
""".split()
_PLAIN_WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{1,23}(?![A-Za-z0-9+/_=-])"
_IDENTIFIERS_PER_DOCUMENT = 8


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 500, size: int = 8000
) -> DataFrame:
    """Generate `size` random keys plus non-secret identifiers, as `text` and `is_secret` columns.

    Identifiers follow common naming styles. `size` of them are built from programming terms. More
    are built from the plain words in up to `max_documents` rows of `docs`, so that the corpus's
    own languages aren't mistaken for secrets.
    """
    spark = docs.sparkSession
    identifier_words = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    common_words = spark.range(size).select("id", identifier_words.alias("words"))
    sampled = sample_by_hash(docs.select("doc_id", "text"), "doc_id", max_documents)
    corpus_words = sampled.select(
        xxhash64("text").alias("id"),
        regexp_extract_all(or_empty(), lit(_PLAIN_WORD), 0).alias("words"),
    )
    identifiers = _generate_identifiers(common_words, 1).union(
        _generate_identifiers(corpus_words, _IDENTIFIERS_PER_DOCUMENT)
    )
    keys = _generate_random_keys(spark, size).withColumn("is_secret", lit(True))
    return keys.union(identifiers.withColumn("is_secret", lit(False)))


def _generate_random_keys(spark: SparkSession, n_keys: int) -> DataFrame:
    alphabet = _seeded_choice(lit(list(KEY_ALPHABETS)), "id").alias("alphabet")
    positions = sequence(lit(1), 20 + col("id") % 29)

    def sample_character(position: Column) -> Column:
        index = pmod(xxhash64("id", position), length("alphabet")).cast("int")
        return substring("alphabet", index + 1, 1)

    keys = array_join(transform(positions, sample_character), "")
    return spark.range(n_keys).select("id", alphabet).select(keys.alias("text"))


def _generate_identifiers(words_df: DataFrame, n_per_row: int) -> DataFrame:
    def sample_phrase(phrase_idx: Column) -> Column:
        sampled_words = (
            _seeded_choice(col("words"), "id", phrase_idx, lit(i)) for i in range(3)
        )
        return lower(concat_ws(" ", *sampled_words))

    phrases = transform(sequence(lit(1), lit(n_per_row)), sample_phrase)
    phrase = col("phrase")
    snake_case = translate(phrase, " ", "_")
    pascal_case = translate(initcap(phrase), " ", "")
    suffix = pmod(xxhash64(phrase), lit(2100)).cast("string")
    styles = array(
        snake_case,
        upper(snake_case),
        pascal_case,
        concat(substring(phrase, 1, 1), substr(pascal_case, lit(2))),
        translate(phrase, " ", ""),
        upper(pascal_case),
        translate(phrase, " ", "-"),
        translate(phrase, " ", "/"),
        concat(pascal_case, suffix),
        concat(
            snake_case, _seeded_choice(lit(["_", "-", "/", "_v", "/v"]), suffix), suffix
        ),
    )
    phrases_df = words_df.select(explode(phrases).alias("phrase")).filter(phrase != "")
    return phrases_df.select(_seeded_choice(styles, phrase, lit("style")).alias("text"))


def _seeded_choice(choices: Column, *seeds: Column | str) -> Column:
    index = pmod(xxhash64(*seeds), greatest(F.size(choices), lit(1)))
    return get(choices, index.cast("int"))
