"""Convert XML extracts into the five cleaned tables, as CSV or in a warehouse.

Every file is parsed and validated once, before any output is written. Malformed files and invalid
elements are rejected with a reason. With `strict`, a file with any invalid element is rejected
entirely. With `abort`, any malformed file or invalid element fails the run and leaves the existing
output unchanged. Relations are ignored. A rerun overwrites the existing output.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, struct, when

from wayfold.operators.cleaning import DEFAULT_CLEANING, Cleaning, strip_quotes
from wayfold.operators.keys import find_duplicate_keys, flag_duplicates
from wayfold.operators.shaping import build_table_rows
from wayfold.operators.unions import stack, union_all
from wayfold.operators.validation import (
    InvalidElementError,
    describe_faults,
    with_validity,
)
from wayfold.plans.rejects import (
    build_invalid_element_rejects,
    build_rejects,
    build_unreadable_file_rejects,
)
from wayfold.schemas import PARENT_TABLES
from wayfold.sources.csv_exports import CsvExport
from wayfold.sources.files import InputFile, list_files
from wayfold.sources.warehouse import Warehouse
from wayfold.sources.xml_extracts import read_extracts
from wayfold.workspace import materialize


class InvalidExtractError(InvalidElementError):
    """Raised on abort. `report` holds each file's status, and `file` is the first failing file."""

    def __init__(self, file: Row, report: DataFrame):
        detail = file.error or f"{file.bad_kind} {file.bad_id!r}: {file.bad_fields}"
        super().__init__(f"{file.path} is {file.status}: {detail}")
        self.file, self.report = file, report


class ExtractionResult:
    """Parsed and validated extracts, split into `accepted` elements and `rejects`."""

    def __init__(
        self,
        spark: SparkSession,
        files: list[InputFile],
        strict: bool = False,
        abort: bool = False,
    ):
        self.strict = strict or abort
        self.scan = read_extracts(spark, files, annotate=with_validity)
        self.accepted = self.scan.rows.filter("valid")
        self._invalid = self.scan.rows.filter(~col("valid"))
        rejects = [
            build_unreadable_file_rejects(self.scan.files, "malformed_file"),
            build_invalid_element_rejects(self.scan),
        ]
        if abort:
            report = self._verdicts()
            if (
                failed_file := report.filter(col("status") != "accepted")
                .orderBy("file_id")
                .first()
            ):
                raise InvalidExtractError(failed_file, report)
        elif strict:
            rejected_file_ids = materialize(self._invalid.select("file_id").distinct())
            self.accepted = self.accepted.join(
                rejected_file_ids, "file_id", "left_anti"
            )
            rejects.append(
                build_rejects(
                    self.scan.files.join(rejected_file_ids, "file_id"), "refused_file"
                )
            )
        self.rejects = union_all(rejects)

    def tables(self, cleaning: Cleaning = DEFAULT_CLEANING) -> dict[str, DataFrame]:
        """Return the five cleaned tables with leading `file_id` and `seq`, keeping duplicates."""
        return build_table_rows(self.accepted, ["file_id", "seq"], cleaning)

    def file_report(self) -> DataFrame:
        """Return one row per file with its `status`, first invalid element and record counts.

        The status is 'malformed', 'accepted' or, if the file has invalid elements, 'invalid' in
        strict mode and 'partial' otherwise. `bad_kind`, `bad_id` and `bad_fields` describe the
        first invalid element in document order.
        """
        is_node = col("kind") == "node"
        is_way = col("kind") == "way"
        count_exprs = {
            "nodes": count_if(is_node),
            "node_tags": F.sum(when(is_node, array_size("tags"))),
            "ways": count_if(is_way),
            "way_nodes": F.sum(when(is_way, array_size("nds"))),
            "way_tags": F.sum(when(is_way, array_size("tags"))),
        }
        counts = self.accepted.groupBy("file_id").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        report = self._verdicts().drop("error").join(counts, "file_id", "left")
        return report.fillna(0, list(count_exprs))

    def _verdicts(self) -> DataFrame:
        first_invalid = self._invalid.groupBy("file_id").agg(
            F.min(struct("seq", "kind", "id", describe_faults().alias("fields"))).alias(
                "bad"
            )
        )
        status = (
            when(col("error").isNotNull(), "malformed")
            .when(col("bad").isNotNull(), "invalid" if self.strict else "partial")
            .otherwise("accepted")
        )
        return self.scan.files.join(first_invalid, "file_id", "left").select(
            "file_id",
            "path",
            status.alias("status"),
            "error",
            *[
                col(f"bad.{name}").alias(f"bad_{name}")
                for name in ("kind", "id", "fields")
            ],
        )


def extract_to_csv(
    spark: SparkSession,
    input_dir: str,
    export: CsvExport,
    strict: bool = False,
    cleaning: Cleaning = DEFAULT_CLEANING,
    abort: bool = False,
) -> ExtractionResult:
    """Write the extracts under `input_dir` as five CSV tables, keeping quotes and duplicates.

    Nodes and ways are written in input order, because a later load keeps the first row per id.
    """
    extraction = ExtractionResult(spark, list_files(spark, input_dir), strict, abort)
    tables = extraction.tables(cleaning)
    sorted_parents = {
        kind: extraction.scan.in_input_order(tables[kind]) for kind in PARENT_TABLES
    }
    export.write(tables | sorted_parents, extraction.rejects)
    return extraction


def extract_to_tables(
    spark: SparkSession,
    input_dir: str,
    warehouse: Warehouse,
    strict: bool = False,
    cleaning: Cleaning = DEFAULT_CLEANING,
    abort: bool = False,
) -> ExtractionResult:
    """Populate the warehouse with the same rows as `extract_to_csv` followed by a CSV load.

    Quotes are stripped after cleaning. The first occurrence of each node or way is kept and later
    duplicates are rejected; child rows from all occurrences are kept.
    """
    extraction = ExtractionResult(spark, list_files(spark, input_dir), strict, abort)
    tables = extraction.tables(cleaning)
    parents = stack("kind", {kind: tables[kind] for kind in PARENT_TABLES})
    key_cols = ["kind", "id"]
    parents = flag_duplicates(
        parents, materialize(find_duplicate_keys(parents, key_cols)), key_cols
    )
    deduplicated = parents.filter(~col("repeat"))
    tables |= {kind: deduplicated.filter(col("kind") == kind) for kind in PARENT_TABLES}

    duplicate_rejects = build_rejects(
        extraction.scan.locate(parents.filter("repeat")), "repeated_key"
    )
    unquoted = {name: strip_quotes(df) for name, df in tables.items()}
    warehouse.replace(unquoted, extraction.rejects.unionByName(duplicate_rejects))
    return extraction
