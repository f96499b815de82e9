"""Exported CSV files: one file per name with its header, replaced on a rerun."""

import csv
import os

from seabound import runs


def test_files_written_and_replaced(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "files")
    listing = {r.file_name: r for r in runs.write_threshold_files(spark, folder, out).collect()}
    names = sorted(f for f in os.listdir(out) if not f.startswith((".", "_")))
    assert names == sorted(listing)
    kinds = {r.kind for r in listing.values()}
    assert kinds == {"gross_range_table", "climatology_table", "gross_range_lookup", "climatology_lookup"}
    for name, row in listing.items():
        with open(os.path.join(out, name), newline="") as fh:
            lines = list(csv.reader(fh))
        assert len(lines) == row.n_rows + 1
        if row.kind == "climatology_table":
            assert lines[0] == [""] + [f"[{m}, {m}]" for m in range(1, 13)]
            assert all(len(line) == 13 for line in lines[1:])
        if row.kind == "gross_range_table" and name.endswith(".binned"):
            lows = [int(line[0].strip("[]").split(",")[0]) for line in lines[1:]]
            assert lows == sorted(lows)
    again = {r.file_name for r in runs.write_threshold_files(spark, folder, out).collect()}
    assert again == set(listing)
    assert sorted(f for f in os.listdir(out) if not f.startswith((".", "_"))) == names
