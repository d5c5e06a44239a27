"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Stages read and return the ``documents`` columns and drop any others. They never truncate text or
modify a row, and they return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerloom import files
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.language import fit_languages, keep_languages
from tickerloom.llm.queries import (
    DOCUMENT_COLUMNS,
    SHARDS,
    read_corpus,
    build_standard_mix,
)
from tickerloom.llm.sharding import shuffle_into_shards
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.session import build_session
from tickerloom.storage.versions import VersionedFolder
from tickerloom.workspace import (
    generate_folder_path,
    releasing_shuffles,
    temporary_tables,
)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier and drop documents with no letters or no dominant language.

    Null and empty texts are dropped. The filter depends only on the text, so duplicate rows get the
    same result and nulls in other columns are ignored. If no row has a ``lang``, every text that
    contains a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return keep_languages(docs, fit_languages(docs)).select(*DOCUMENT_COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group.

    Null and empty texts form one group, and exact duplicates are reduced to one row. Null IDs sort
    last, and ties on ID are broken by row hash.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one.

    Null and empty texts are kept. Duplicate rows get the same result, while rows that only share an
    ID are evaluated independently.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each whole document zero to two times.

    Texts with no words are excluded. A null source is treated as its own source, IDs may be null or
    non-unique, and each duplicate row counts as a separate document.
    """
    return build_standard_mix(docs.select(*DOCUMENT_COLUMNS)).whole_documents()


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the rows and assign each a ``shard`` and a ``slot`` within that shard.

    Every row gets a unique position, including duplicate, empty and all-null rows.
    """
    return shuffle_into_shards(docs.select(*DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading any text."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    documents, benchmark = (
        read_corpus(spark, sf_dir, name).selectExpr(f"{hash_expr} AS file")
        for name in ("documents", "benchmark")
    )
    return str(
        documents.union(benchmark).selectExpr("bit_xor(DISTINCT file)").first()[0]
    )


def _run_stages(
    spark: SparkSession, sf_dir: str, output: files.Location
) -> dict[str, str]:
    docs, stage_paths = read_corpus(spark, sf_dir), {}
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, files.join(output, name))
        if stage_output.latest() is None:
            with releasing_shuffles(spark), temporary_tables():
                stage_output.publish(stage(spark, docs, sf_dir).write.parquet)
        stage_paths[name] = stage_output.current()
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def prepare_corpus(
    spark: SparkSession, sf_dir: str, output: files.Location
) -> dict[str, str]:
    """Run the pipeline on ``documents`` and return each stage's Parquet path under ``output``.

    A stage's output is committed only once it is complete, so rerunning a failed job resumes after
    the last completed stage. Raises ``ValueError`` if ``output`` was created from different input
    files.
    """
    marker_path = files.join(output, "_INPUT")
    fingerprint = _input_fingerprint(spark, sf_dir)
    stored_fingerprint = files.exists(spark, marker_path) and files.read_text(
        spark, marker_path
    )
    if not stored_fingerprint:
        files.create_text(spark, marker_path, fingerprint, rewrite=True)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{output} was begun from other input files; name a new folder."
        )
    return _run_stages(spark, sf_dir, output)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage as Parquet to the shared folder."""
    *_, shards_path = _run_stages(
        spark, sf_dir, generate_folder_path(spark, "corpus")
    ).values()
    return spark.read.parquet(shards_path)


def main() -> None:
    """Prepare a corpus, and print the rows that each stage left and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    for name, path in prepare_corpus(spark, args.inputs, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
