"""Jobs over the landing area (fetched files) and the portal pages.

Each job takes ``(spark, tables_dir)`` and reads ``landed_files`` or
``portal_pages`` from it.  Ingestion jobs write their staging tables into a
fresh warehouse under the shared folder, so each run starts with empty
staging; decoded rows are written once and read back, so no body is decoded
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorlake.plans.replay import replay_landed_refreshes
from sectorlake.plans.warehouse import Staged, StagingArea, Warehouse, refresh_from
from sectorlake.session import new_run_dir, written
from sectorlake.sources import landing as L
from sectorlake.sources import portal as P
from sectorlake.sources.csv_blocks import read_csv_files
from sectorlake.sources.fetch import fetch_files, fetch_from_mirror
from sectorlake.sources.lines import read_table
from sectorlake.sources.sync import LandingArea, sync_from_mirror


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portal_pages")


def landed_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files each ingestion reads: latest successful fetch per name, by role."""
    return L.landed_file_selection(_landed(spark, tables_dir))


LANDED_FILE_SELECTION_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (file_name) file_id, file_name, http_status, content FROM landed_files
  ORDER BY file_name, fetched_at DESC, file_id DESC),
usable AS (SELECT file_id, file_name FROM latest WHERE http_status = 200 AND content IS NOT NULL)
SELECT file_id, file_name, 'activity' AS role FROM usable
WHERE file_name LIKE '%.zip' AND contains(file_name, 'EMTAK')
UNION ALL
SELECT file_id, file_name, 'header' FROM usable
WHERE file_name LIKE '%.zip' AND contains(file_name, 'yldandmed')
UNION ALL
SELECT file_id, file_name, 'tax' FROM usable
WHERE file_name LIKE '%.csv' AND contains(file_name, 'tasutud_maksud')
"""


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every readable landed ZIP archive."""
    return L.archive_members(_landed(spark, tables_dir))


def unreadable_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetches that failed, and archives or workbooks that do not open."""
    return L.unreadable_landed_files(_landed(spark, tables_dir))


def stage_landed(staging: StagingArea, landed: DataFrame) -> Staged:
    """Decode and type the register archives and tax CSVs into the staging tables.

    Every usable body is read and decoded once, for all its roles; the decoded
    rows (and per-file reject markers) are written once and typing and the
    reject lists are derived from them.  The lists of rejected tax files and
    unreadable archives replace those of the run before.
    """
    decoded = staging.write("decoded", L.spread(L.decode_landed(landed)))
    warehouse = staging.warehouse
    L.rejected_tax_files(decoded).write.mode("overwrite").parquet(
        warehouse.path("rejected_tax_files"))
    L.rejected_archives(decoded).write.mode("overwrite").parquet(
        warehouse.path("rejected_archives"))
    return Staged(activity=staging.write("activity_revenue", L.typed_activity(decoded)),
                  header=staging.write("report_header", L.typed_header(decoded)),
                  tax=staging.write("tax_turnover", L.typed_tax(decoded)))


# Files of a folder by name, case-sensitive, and what they hold.
CSV_FILES = {"activity": "*EMTAK*.csv", "header": "*yldandmed*.csv", "tax": "*tasutud_maksud*.csv"}


def stage_csv_folder(staging: StagingArea, folder: str) -> Staged:
    """Stage the extracted CSV files of a folder; a large file is read by many tasks."""
    def rows(role: str) -> DataFrame:
        return read_csv_files(staging.warehouse.spark, folder, CSV_FILES[role], role,
                              lambda found, name: staging.write(name, found))

    return Staged(activity=staging.write("activity_revenue", L.typed_activity(rows("activity"))),
                  header=staging.write("report_header", L.typed_header(rows("header"))),
                  tax=staging.write("tax_turnover", L.typed_tax(rows("tax"))))


def refresh_csv_folder(warehouse: Warehouse, folder: str) -> int:
    """Refresh a lasting warehouse from a folder of extracted CSV files; returns the facts appended."""
    return refresh_from(warehouse, lambda staging: stage_csv_folder(staging, folder))


def _ingest(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, Staged]:
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    staging = StagingArea(warehouse)
    return warehouse, stage_landed(staging, _landed(spark, tables_dir))


def register_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage activity revenue (and report headers) from the landed register archives."""
    return _ingest(spark, tables_dir)[1].activity


def archive_report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage report headers from the first member of every landed yldandmed archive."""
    staging = StagingArea(Warehouse(spark, new_run_dir(spark, "warehouse")))
    raw = staging.write("header_decoded",
                        L.spread(L.header_rows_from_archives(_landed(spark, tables_dir))))
    return staging.write("report_header", L.typed_header(raw))


def tax_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage typed quarterly turnover from every accepted landed tax CSV."""
    staging = StagingArea(Warehouse(spark, new_run_dir(spark, "warehouse")))
    raw = staging.write("tax_decoded", L.spread(L.tax_csv_rows(_landed(spark, tables_dir))))
    L.rejected_tax_files(raw).write.mode("overwrite").parquet(
        staging.warehouse.path("rejected_tax_files"))
    return staging.write("tax_turnover", L.typed_tax(raw))


def rejected_tax_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tax files that tax ingestion skips, with the reason."""
    return L.rejected_tax_files(L.tax_csv_rows(_landed(spark, tables_dir)))


def workbook_sheet_cells(spark: SparkSession, tables_dir: str, sheet: str = "Sheet1") -> DataFrame:
    """The named sheet of every landed workbook as a table, created only if absent."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    target = warehouse.path("workbook_cells")
    cells = L.workbook_cells(_landed(spark, tables_dir), sheet)
    cells.write.mode("ignore").parquet(target)
    return spark.read.parquet(target)


def landing_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole refresh from the landed files into an empty warehouse; the fact table."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    refresh_landed(warehouse, _landed(spark, tables_dir))
    return warehouse.read("fact_turnover")


def refresh_landed(warehouse: Warehouse, landed: DataFrame) -> int:
    """Refresh a lasting warehouse from landed files; returns the facts appended.

    Stored rows never change, and the same files again change no table.
    """
    return refresh_from(warehouse, lambda staging: stage_landed(staging, landed))


def landed_refresh_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarterly refresh from landed files, run over their history into one warehouse."""
    warehouse = Warehouse(spark, new_run_dir(spark, "replay"))
    return replay_landed_refreshes(warehouse, _landed(spark, tables_dir), refresh_landed)


def portal_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From portal pages to facts: find the links, take the files from the mirror, refresh."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    refresh_from_portal(warehouse, _pages(spark, tables_dir), read_table(spark, tables_dir, "mirror_files"))
    return warehouse.read("fact_turnover")


def refresh_from_portal(warehouse: Warehouse, pages: DataFrame, mirror: DataFrame) -> int:
    """Land the files that the pages link to and refresh; returns the facts appended.

    The failed addresses of the latest refresh are in the table ``failed_fetches``.
    """
    landed, failed = fetch_from_mirror(P.download_manifest(pages), mirror)
    failed.write.mode("overwrite").parquet(warehouse.path("failed_fetches"))
    return refresh_landed(warehouse, written(landed, "landed"))


def landing_area_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land what is new or changed on the portal; what became of each linked file name."""
    area = LandingArea(spark, new_run_dir(spark, "landing"), _landed(spark, tables_dir))
    return sync_from_mirror(area, P.download_manifest(_pages(spark, tables_dir)),
                            read_table(spark, tables_dir, "mirror_files"))


def register_index_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links under the annual-report heading of every fetched register page."""
    return P.register_index_links(_pages(spark, tables_dir))


def tax_index_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links inside the tax-file container of every fetched tax page."""
    return P.tax_index_links(_pages(spark, tables_dir))


def download_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute URL and file name of every register archive and tax CSV link found."""
    return P.download_manifest(_pages(spark, tables_dir))


def link_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each manifest link first appeared on each portal page."""
    return P.link_first_seen(_pages(spark, tables_dir))


def fetch_manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every manifest URL once and land the bodies, with an error per failed URL."""
    target = new_run_dir(spark, "landing")
    fetch_files(P.download_manifest(_pages(spark, tables_dir))).write.parquet(target)
    return spark.read.parquet(target)
