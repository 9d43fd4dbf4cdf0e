"""One warehouse over several runs on a folder of export files that grows."""

from __future__ import annotations

import os

import pytest
from helpers import aliases_frame

from faregate.plans.export_updates import ExportFolder, loaded_files, update_warehouse
from faregate.plans.warehouse import LoadInterrupted, Warehouse, appended_facts
from faregate.sources.tables import RAW_COLUMNS

HEADER = ";".join(RAW_COLUMNS)
SLOT = "{};08:00:00;08:15:00;LineaD;T1;Callao;{};0;0;{}"


def _land(folder, name, *lines):
    with open(os.path.join(folder, name), "w") as file:
        file.write("".join(line + "\n" for line in lines))


def _stored(wh):
    return sorted((r.id_registro, f"{r.fecha:%m-%d}", r.pax_total) for r in appended_facts(wh).collect())


def test_each_run_adds_what_the_folder_holds_beyond_all_earlier_ones(spark, scratch):
    landing = os.path.join(scratch, "exports")
    os.mkdir(landing)
    aliases, source = aliases_frame(spark), ExportFolder(spark, landing)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()

    # Made-up exports: January with a damaged file and a note, then February, which re-sends a day of January.
    _land(landing, "202401 d.csv", HEADER, SLOT.format("05/01/2024", 10, 10), SLOT.format("08/01/2024", 20, 20))
    _land(landing, "damaged.csv", "a;b", "1;2")
    _land(landing, "notes.txt", "hello")
    _land(landing, "empty.csv")
    (facts,) = update_warehouse(wh, source, aliases, f"{scratch}/run-a")
    assert facts.count() == 2
    january = _stored(wh)
    assert january == [(1, "01-05", 10), (2, "01-08", 20)]
    assert update_warehouse(wh, source, aliases, f"{scratch}/run-b") == []

    _land(landing, "202402.csv", HEADER, SLOT.format("08/01/2024", 99, 99), *(SLOT.format(f"0{day}/02/2024", day, day) for day in (1, 2, 5)))
    with pytest.raises(LoadInterrupted):
        update_warehouse(wh, source, aliases, f"{scratch}/run-c", stop_after="registros_part")
    assert len(_stored(wh)) in (3, 4)

    # March arrives before the stopped run is repeated: a new session finishes February first.
    _land(landing, "202403.csv", HEADER, SLOT.format("01/02/2024", 77, 77), SLOT.format("01/03/2024", 3, 3))
    again = Warehouse(spark.newSession(), os.path.join(scratch, "wh"))
    assert len(update_warehouse(again, source, aliases, f"{scratch}/run-d")) == 2
    stored = _stored(again)
    assert stored[:2] == january
    assert sorted(row[1:] for row in stored[2:]) == [("02-01", 1), ("02-02", 2), ("02-05", 5), ("03-01", 3)]
    assert update_warehouse(again, source, aliases, f"{scratch}/run-e") == [] and _stored(again) == stored

    files = {r.file_name: (r.run, r.status, r.reason, r.data_rows) for r in loaded_files(again).collect()}
    assert files == {
        "202401 d.csv": (1, "loaded", None, 2), "damaged.csv": (1, "rejected", "no layout", 0),
        "202402.csv": (2, "loaded", None, 4), "202403.csv": (3, "loaded", None, 2),
    }
