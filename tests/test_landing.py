"""Which delivered lines are good: made-up branch lines covering each way a line can be bad."""

from __future__ import annotations

import tempfile
from pathlib import Path

from cardflow import entrypoints
from cardflow.plans import load
from cardflow.session import job_dir

FILE = "p000/cdw_sapp_branch_20190102.json"
LINES = [
    (1, '{"BRANCH_CODE":1,"BRANCH_STATE":"NY","BRANCH_ZIP":10001}', None),
    (2, '{"BRANCH_CODE":2}', None),  # missing keys give NULL
    (3, '{"BRANCH_CODE":3,"EXTRA":true}', None),  # unknown keys are ignored
    (4, '{"BRANCH_CODE":4,"BRANCH_STATE":7}', None),  # a number where text is due is kept as text
    (5, "   ", "blank line"),
    (6, '{"BRANCH_CODE":6,"BRANCH_STA', "not one JSON object"),
    (7, '{"BRANCH_CODE":7} trailing', "not one JSON object"),
    (8, '[{"BRANCH_CODE":8}]', "not one JSON object"),
    (9, '{"BRANCH_CODE":"9"}', "malformed JSON or wrong value type"),
    (10, '{"BRANCH_CODE":10,"BRANCH_ZIP":"NaN"}', "malformed JSON or wrong value type"),
    (11, "{'BRANCH_CODE':11}", "malformed JSON or wrong value type"),
    (12, '{"BRANCH_CODE":12.5}', "malformed JSON or wrong value type"),
    (13, '{"BRANCH_CODE":13}{"BRANCH_CODE":14}', ""),  # two objects
    (14, '{"BRANCH_CODE":14} }', ""),
    (15, '{"BRANCH_CODE":15}\r', None),  # as Windows files end their lines
    (16, '{"BRANCH_CODE":16}\t', None),
    (17, '{"BRANCH_CODE":17},{"BRANCH_CODE":18}', "not one JSON object"),
]


def test_json_files_are_loaded_once(spark, tiny_dir):
    """Made-up branch files: a bad line, a branch sent twice and one without a code."""
    folder = tempfile.mkdtemp(prefix="delivered-")
    Path(folder, "p0").mkdir()
    Path(folder, "p0/cdw_sapp_branch_1.json").write_text('{"BRANCH_CODE":1,"BRANCH_STATE":"XX"}\r\nbad\n{"BRANCH_CODE":1,"BRANCH_STATE":"YY"}\n')
    first = entrypoints.refresh_from_json_files(spark, tiny_dir, folder)
    again = entrypoints.refresh_from_json_files(spark, tiny_dir, folder)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert first.where("BRANCH_STATE = 'YY'").count() > 0 and first.where("BRANCH_STATE = 'XX'").count() == 0
    Path(folder, "cdw_sapp_branch_2.json").write_text('{"BRANCH_STATE":"ZZ"}\n{"BRANCH_CODE":1,"BRANCH_STATE":" xx "}')
    last = entrypoints.refresh_from_json_files(spark, tiny_dir, folder)
    bad = load.read_quarantine(spark, job_dir(spark, "refreshed", folder) + "/warehouse", "branch").collect()
    assert [(r.LINE_NO, r.LINE) for r in bad] == [(2, "bad")]
    assert {r.BRANCH_STATE for r in last.collect()} & {"XX", "YY", "ZZ"} == {"YY"}  # p0/... is the greater name
