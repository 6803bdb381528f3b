"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All but the last return the columns of ``docs``. See each operator for its handling of nulls, duplicate rows
and other edge cases. In every stage, empty input yields empty output and extra columns pass through unchanged.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, size, struct, when, xxhash64

from wearwatch.errors import UsageError
from wearwatch.llm.decontamination import drop_contaminated
from wearwatch.llm.near_duplicates import drop_near_duplicates
from wearwatch.llm.piece_codec import encode_and_decode
from wearwatch.llm.quality_rules import fit_ngram_model, score_quality
from wearwatch.llm.queries import read, load_default_piece_model, token_summary_columns
from wearwatch.llm.secret_scan import scan_secrets
from wearwatch.sources import filesystem
from wearwatch.sources.outputs import resolve_current_folder, read_metadata, write_table
from wearwatch.sources.scratch import scratch_folder, new_scratch_location


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and those the n-gram model rates poorly. Null or empty text is too short."""
    model = fit_ngram_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return score_quality(_pack_rows(docs), model).where("kept").select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one. Nulls are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Rows without credentials are unchanged."""
    row = col("row").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        )
    return scan_secrets(_pack_rows(docs)).select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the IDs and the decoded text. Null texts have no token IDs.

    The new columns overwrite existing columns with the same names.
    """
    encoded_df = encode_and_decode(_pack_rows(docs), load_default_piece_model()).select(
        "row", "token_ids", *token_summary_columns()
    )
    token_columns = encoded_df.columns[1:]
    return encoded_df.withColumn("row", col("row").dropFields(*token_columns)).select(
        "row.*", *token_columns
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet, which the next one reads.

    The result is written to ``output``, which must not exist and defaults to a new directory under
    ``spark.checkpoint.dir``. Intermediate tables are deleted at the end unless ``work`` is set. Rerunning with the
    same ``work`` directory resumes after the last completed stage, or starts over if an input file has changed.
    """
    output = output or new_scratch_location(spark, "corpus")
    if filesystem.exists(spark, output):
        raise UsageError(f"{output} exists already")
    docs = read(spark, sf_dir, "documents")
    source = _input_fingerprint(spark, sf_dir) if work else sf_dir
    with (
        nullcontext(work) if work else scratch_folder(spark, "corpus-stages")
    ) as work_dir:
        for stage_name, transform in STAGES[:-1]:
            stage_path = f"{work_dir}/{stage_name}"
            if (
                read_metadata(spark, resolve_current_folder(spark, stage_path)).get(
                    "made_from"
                )
                != source
            ):
                write_table(
                    transform(spark, docs, sf_dir), stage_path, made_from=source
                )
            source = resolve_current_folder(spark, stage_path)
            docs = spark.read.parquet(source)
        _, final_transform = STAGES[-1]
        final_transform(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the path, size and modification time of each input table's files without reading any data columns."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hash_dfs = (
        read(spark, sf_dir, table).select(file_hash).distinct()
        for table in ("documents", "labels", "benchmark")
    )
    return ",".join(
        str(hash_df.agg(bit_xor("file")).first()[0]) for hash_df in hash_dfs
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
