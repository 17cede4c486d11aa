"""The weekly job from a CSV export folder to a dated snapshot."""

import csv
import os

import pytest
from concierge.schemas import ORDER_COLUMNS
from concierge.sources.files import NoInputFiles, list_csv_files
from tests.helpers import record


def write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        w.writerow(ORDER_COLUMNS)
        for r in rows:
            w.writerow([r[c] for c in ORDER_COLUMNS])


def test_no_csv_file_is_an_error(spark, tmp_path):
    root = str(tmp_path / "empty")
    write_csv(f"{root}/a_20240102.CSV", [record(1)])
    with pytest.raises(NoInputFiles):
        list_csv_files(spark, root)
