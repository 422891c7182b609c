"""Tests for streaming jobs with late data, restarts and crashes. Invalid input is synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.extracts import TINY_EXTRACT, build_element_xml, build_extract_xml
from tests.maps import make_delivery, generate_dirty_map
from tests.support import Crash, crash, collect_sorted_rows, write_files, write_rows
from wayfold.reports.standard import top_banks
from wayfold.schemas import BIGINT, DELIVERY, build_schema
from wayfold.sources.versions import commit
from wayfold.streaming.activity import EditingSessions, HourlyEdits
from wayfold.streaming.elements import LatestElements, TopAmenities
from wayfold.streaming.ingest import ExtractIngest
from wayfold.streaming.job import CurrentStateTable, AppendTable, read_deliveries


class StreamHarness:
    """Writes deliveries to an input folder and restarts a streaming job to process them."""

    def __init__(self, spark, folder, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.files = 0

    def job(self):
        return self.job_type(self.spark, self.folder / "job")

    def land(self, *deliveries):
        self.files += 1
        write_rows(self.folder / f"in/{self.files}.parquet", deliveries, DELIVERY)
        return read_deliveries(self.spark, str(self.folder / "in"), files_per_batch=1)

    def deliver(self, *deliveries):
        self.job().catch_up(self.land(*deliveries))
        return self.job().read()


def read_published_rows(table):
    """Read the table's current parts as plain Parquet, as an external reader would."""
    return table.spark.read.parquet(*map(table.path_of, table.latest().parts))


def timestamp_at(time_of_day):
    return f"2016-01-01T{time_of_day}Z"


def test_late_older_version_does_not_overwrite_newer_version(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LatestElements)
    harness.deliver(
        make_delivery(5, version="10", tags=[("k", "new")]),
        make_delivery(6, "way", nds=["1"]),
    )
    latest_df = harness.deliver(
        make_delivery(7, id="+1", version="9"),
        make_delivery(4, version="10"),
        make_delivery(8, version="v2"),
    )
    assert collect_sorted_rows(
        latest_df, "kind", "id", "version", "seq", "tags", "nds", "deliveries"
    ) == [
        ("node", 1, 10, 5, [("k", "new")], None, 3),
        ("way", 1, 1, 6, None, ["1"], 1),
    ]
    assert collect_sorted_rows(
        read_published_rows(harness.job().elements)
    ) == collect_sorted_rows(latest_df)
    assert collect_sorted_rows(harness.job().rejects.read(), "location", "detail") == [
        (8, "v2")
    ]


def test_retagging_removes_amenity_from_published_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TopAmenities)
    cafe_tag = ("amenity", "cafe")
    initial_df = harness.deliver(
        make_delivery(
            1, id="1", version="2", tags=[cafe_tag, ("disused:Ame'nity", " 'cafe' ")]
        ),
        make_delivery(2, id="2", tags=[("amenity", "bank"), ("amenity:type", "no")]),
    )
    assert collect_sorted_rows(initial_df) == [("bank", 1), ("cafe", 2)]
    updated_df = harness.deliver(
        make_delivery(3, id="1", version="1", tags=[("amenity", "stale")]),
        make_delivery(4, id="2", version="2"),
        make_delivery(5, id="3", uid=None, tags=[cafe_tag]),
    )
    assert (
        collect_sorted_rows(updated_df)
        == collect_sorted_rows(read_published_rows(harness.job().totals))
        == [("cafe", 2)]
    )


def test_duplicate_and_late_deliveries_are_counted_by_event_hour(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyEdits)
    years_later = datetime(2019, 1, 1, tzinfo=UTC)
    harness.deliver(
        make_delivery(1, received_at=datetime(2016, 1, 1, 1, tzinfo=UTC)),
        make_delivery(2),
    )
    counts_df = harness.deliver(
        make_delivery(3, received_at=datetime(2016, 1, 1, 1, 0, 0, 1, UTC)),
        make_delivery(
            4, id="01", timestamp=timestamp_at("00:59:59"), received_at=years_later
        ),
        make_delivery(5, timestamp="2016-02-30T00:00:00Z"),
        make_delivery(6, version=None),
    )
    assert collect_sorted_rows(counts_df) == [("2016-01-01T00", "node", 4, 2, 2)]
    assert collect_sorted_rows(
        read_published_rows(harness.job().counts)
    ) == collect_sorted_rows(counts_df)


def test_late_edit_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EditingSessions)
    edit_times = ("10:00:00", "11:00:00", "11:30:01")
    initial_df = harness.deliver(
        *[
            make_delivery(seq, timestamp=timestamp_at(time))
            for seq, time in enumerate(edit_times)
        ]
    )
    assert initial_df.count() == 3
    merged_df = harness.deliver(
        make_delivery(9, "way", uid=" 1", timestamp=timestamp_at("10:30:00"))
    )
    assert collect_sorted_rows(merged_df) == [
        (1, timestamp_at("10:00:00"), timestamp_at("11:00:00"), 3, 2),
        (1, timestamp_at("11:30:01"), timestamp_at("11:30:01"), 1, 1),
    ]
    assert collect_sorted_rows(
        read_published_rows(harness.job().sessions), "deliveries"
    ) == [(1,), (3,)]


def test_batch_rewrites_only_sessions_near_its_event_times(
    spark, tmp_path, monkeypatch
):
    def write_edits(batch_id, edits):
        batch_df = spark.createDataFrame(edits, "uid bigint, time bigint")
        job.write_batch(batch_df.withColumn("kind", lit("node")), batch_id)
        return set(job.sessions.latest().parts)

    monkeypatch.setattr("wayfold.sources.key_ranges.ROWS_PER_RANGE", 4)
    job = EditingSessions(spark, tmp_path, gap_seconds=10)
    uids = range(4)
    isolated_edits = [(uid, time) for uid in uids for time in range(0, 1000, 100)]
    initial_parts = write_edits(
        0, [*isolated_edits, *[(9, time) for time in range(200, 510, 10)]]
    )
    updated_parts = write_edits(1, [(uid, 2000) for uid in uids])
    assert len(initial_parts) == 9 and len(initial_parts - updated_parts) == 1

    # The long session is keyed by its end time, several key ranges after the edit that extends it.
    assert len(updated_parts & write_edits(2, [(9, 190)])) >= 5
    expected = [
        (uid, time, time, 1)
        for uid, time in [*isolated_edits, *[(uid, 2000) for uid in uids]]
    ]
    result = collect_sorted_rows(
        job.sessions.read(), "uid", "first", "last", "deliveries"
    )
    assert result == sorted([*expected, (9, 190, 500, 32)])


@pytest.mark.parametrize(
    "job_type", [LatestElements, TopAmenities, HourlyEdits, EditingSessions]
)
def test_batch_sizes_and_crashes_do_not_change_the_result(spark, tmp_path, job_type):
    deliveries = generate_dirty_map(seed=2)["raw_elements"]
    expected = collect_sorted_rows(
        StreamHarness(spark, tmp_path / "at_once", job_type).deliver(*deliveries)
    )
    assert expected

    class FailAfterWriteJob(job_type):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise Crash

    harness = StreamHarness(spark, tmp_path / "in_pieces", FailAfterWriteJob)
    harness.land(*deliveries[500:])
    with pytest.raises(StreamingQueryException, match="Crash"):
        harness.deliver(*deliveries[200:500])
    harness.job_type = job_type
    assert collect_sorted_rows(harness.deliver(*deliveries[:200])) == expected


def test_extracts_are_ingested_exactly_once_after_crash_between_table_commits(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in box", {"7__tiny %41.osm": TINY_EXTRACT, "empty.osm": ""}
    )
    failing_job = ExtractIngest(spark, input_dir, tmp_path / "landing")
    failing_job.tables["way"].publish = crash
    with pytest.raises(StreamingQueryException, match="Crash"):
        failing_job.catch_up(failing_job.arrivals())

    mixed_xml = build_extract_xml(
        build_element_xml("node", "1"), build_element_xml("way", "x")
    )
    write_files(
        tmp_path / "in box", {"8__mixed.osm": mixed_xml, "cut.osm": TINY_EXTRACT[:400]}
    )
    job = ExtractIngest(spark, input_dir, tmp_path / "landing")
    job.catch_up(job.arrivals(files_per_batch=1))

    assert collect_sorted_rows(
        job.tables["node"].read().groupBy("file_id").count()
    ) == [(7, 4), (8, 1)]
    assert [table.read().count() for table in job.tables.values()] == [5, 11, 2, 6, 4]
    reject_counts_df = job.rejects.read().groupBy("reason").count()
    assert collect_sorted_rows(reject_counts_df) == [
        ("invalid_element", 1),
        ("malformed_file", 2),
    ]
    assert collect_sorted_rows(top_banks(spark, job.folder)) == [("Peoples BANK", 2)]


def test_append_table_compacts_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wayfold.streaming.job._MERGE_WIDTH", 3)
    table = AppendTable(spark, tmp_path, build_schema(id=BIGINT))
    part_counts = []
    for batch_id in range(10):
        commit(*table.absorbing(spark.range(batch_id, batch_id + 1), batch_id))
        part_counts.append(len(table.latest().parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(table.read()) == [(id,) for id in range(10)]
    assert table.absorbing(spark.range(1), 9) == []


def test_small_batch_reads_and_rewrites_one_key_range(spark, tmp_path, monkeypatch):
    def deduplicate(df):
        row_counts.append(df.count())
        return df.distinct()

    monkeypatch.setattr("wayfold.sources.key_ranges.ROWS_PER_RANGE", 10)
    table = CurrentStateTable(spark, tmp_path, build_schema(id=BIGINT), col("id"))
    row_counts = []
    commit(*table.updating(spark.range(-50, 50), deduplicate, 0))
    parts_before = set(table.latest().parts)
    commit(*table.updating(spark.range(3, 5), deduplicate, 1))
    assert (
        row_counts == [100, 12] and len(parts_before - set(table.latest().parts)) == 1
    )
    assert collect_sorted_rows(read_published_rows(table)) == [
        (id,) for id in range(-50, 50)
    ]
    assert table.updating(spark.range(1), deduplicate, 1) == []


def test_input_directory_is_listed_once_per_run(spark, tmp_path, monkeypatch):
    list_calls = []
    monkeypatch.setattr(
        "wayfold.streaming.ingest.visible_files", lambda _: list_calls.append(1) or {}
    )
    input_dir = write_files(tmp_path / "in", dict.fromkeys("ab", TINY_EXTRACT))
    job = ExtractIngest(spark, input_dir, tmp_path / "landing")
    job.catch_up(job.arrivals(files_per_batch=1))
    assert job.rejects.latest().progress["batch"] == len(list_calls) == 1
