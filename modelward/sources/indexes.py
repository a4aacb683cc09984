"""Save, extend and load a cell index.

An index folder contains ``cells``, the clustered ``members``, a versioned ``additions`` table of
vectors appended later, and a ``state`` that records whether the save completed. ``members`` and
``additions`` are partitioned by cell. Before each ``additions`` version is committed, a snapshot of
the updated cells is written to ``grown_cells``, so loading an index does not scan any vectors.
"""

from pyspark.sql import DataFrame, SparkSession

from modelward.functions.sql import literal
from modelward.operators.cell_index import CellIndex, grown_cells, place
from modelward.operators.joins import lookup_join
from modelward.operators.ordering import with_position
from modelward.sources.folders import is_write_complete
from modelward.sources.sinks import write_report, write_table
from modelward.sources.tables import InputError
from modelward.sources.versioned_table import VersionedTable
from modelward.workspace import checkpoint, scratch_scope

_STATE_SCHEMA = "finished boolean, slack double"
_MEMBERS_SCHEMA = """doc_id bigint, embedding array<float>, cell_id int, distance double,
    file_id bigint, row_no bigint"""


def save_index(index: CellIndex, folder: str) -> CellIndex:
    """Write an index, overwriting any existing one, and return it reloaded from storage.

    Large cells are split across multiple write tasks.
    """
    spark = index.cells.sparkSession
    _write_state(index, folder, finished=False)
    write_table(
        _repartition_by_cell(index.members),
        f"{folder}/members",
        partition_by=["cell_id"],
    )
    write_table(index.cells, f"{folder}/cells")
    if (additions := _get_additions_table(spark, folder)).next_version:
        write_table(
            index.cells, _get_updated_cells_path(folder, additions.next_version)
        )
        additions.replace(spark.createDataFrame([], _MEMBERS_SCHEMA))
    _write_state(index, folder, finished=True)
    return load_index(spark, folder)


def save_slack(index: CellIndex, folder: str) -> None:
    """Persist a loaded index's updated slack so that later searches of the saved index use it."""
    _write_state(index, folder, finished=True)


def load_index(spark: SparkSession, folder: str) -> CellIndex:
    """Load a saved index with its additions, raising ``InputError`` if it is missing or incomplete.

    ``members`` also has ``file_id`` and ``row_no``, which are NULL except for appended vectors.
    """
    state_path = f"{folder}/state"
    state = (
        is_write_complete(spark, state_path)
        and spark.read.json(state_path, _STATE_SCHEMA).head()
    )
    if not state or not state.finished:
        raise InputError(f"there is no completely saved index at {folder}")
    cells = spark.read.parquet(f"{folder}/cells")
    members = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{folder}/members")
    if (additions := _get_additions_table(spark, folder)).next_version:
        members = members.unionByName(additions.read())
        cells = spark.read.parquet(
            _get_updated_cells_path(folder, additions.next_version - 1)
        )
    return CellIndex(cells, members, state.slack)


def extend_index(vectors: DataFrame, folder: str) -> CellIndex:
    """Atomically append rows of ``file_id, row_no, embedding`` to a saved index.

    New rows get sequential document ids after the current maximum. Files that are already indexed
    are skipped, and an index with no cells is left unchanged.
    """
    spark = vectors.sparkSession
    with scratch_scope():
        index = load_index(spark, folder)
        indexed_files = checkpoint(index.members.select("file_id").distinct())
        new_vectors = checkpoint(
            lookup_join(vectors, indexed_files, ["file_id"], "left_anti")
        )
        max_doc_id = index.members.selectExpr("max(doc_id)").first()[0]
        if max_doc_id is not None and not new_vectors.isEmpty():
            doc_ids = with_position(
                new_vectors.select("file_id", "row_no"), [], ["file_id", "row_no"]
            )
            doc_ids = doc_ids.selectExpr(
                "file_id", "row_no", f"position + 1 + {max_doc_id}L AS doc_id"
            )
            doc_ids = checkpoint(doc_ids)
            new_members = place(
                lookup_join(new_vectors, doc_ids, ["file_id", "row_no"]), index
            )
            additions = _get_additions_table(spark, folder)
            cells_path = _get_updated_cells_path(folder, additions.next_version)
            write_table(grown_cells(index.cells, new_members), cells_path)
            additions.commit(
                _repartition_by_cell(
                    checkpoint(lookup_join(new_members, doc_ids, ["doc_id"]))
                )
            )
    return load_index(spark, folder)


def _get_additions_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/additions", partition_by=["cell_id"], schema=_MEMBERS_SCHEMA
    )


def _get_updated_cells_path(folder: str, version: int) -> str:
    return f"{folder}/grown_cells/{version:010d}"


def _repartition_by_cell(members: DataFrame) -> DataFrame:
    return members.repartitionByRange(
        max(members.rdd.getNumPartitions(), 1), "cell_id", "doc_id"
    )


def _write_state(index: CellIndex, folder: str, finished: bool) -> None:
    state_sql = f"SELECT {finished} AS finished, {literal(index.slack)} AS slack"
    write_report(index.cells.sparkSession.sql(state_sql), f"{folder}/state")
