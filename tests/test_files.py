"""Reading delivered CSV files from a folder: line numbers, BOM, CRLF, day globs."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from gridledger.sources.files import read_day_files

HEADER = '"id";"productcode";"productname";"energy";"consumptiontype";"deleted";"modificationdate"'


def write(folder, name, lines, bom=False):
    text = ("﻿" if bom else "") + "\r\n".join(lines) + "\r\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_missing_day_fails(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-files-")
    with pytest.raises(AnalysisException):
        read_day_files(spark, folder, "prices", "2021-02-01").count()
