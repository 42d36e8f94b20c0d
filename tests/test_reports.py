"""Reports written from small export files by the command line; all rows are made up for the test."""

from __future__ import annotations

import tempfile
from pathlib import Path

from lessonlens.__main__ import main
from lessonlens.sources.text import read_csv_with_header, write_csv_with_header


def _report(name: str, files: dict[str, str]) -> tuple[list[str], list[str]]:
    """The report's lines and the lines set aside, for input files with the given content."""
    folder = Path(tempfile.mkdtemp(prefix="reports-"))
    for file, content in files.items():
        (folder / file).write_bytes(content.encode())
    out = folder / "out"
    patterns = dict.fromkeys(f"{folder}/{file.split('-')[0]}*" for file in files)
    assert main(["report", name, str(out), *patterns]) == 0
    texts = [[line for part in sorted(path.rglob("part-*.txt")) for line in part.read_text().splitlines()] for path in (out / "lines", out / "unreadable")]
    return texts[0], sorted(texts[1])


def test_course_ranking_from_view_shards(spark):
    lines, unreadable = _report(
        "course_ranking",
        {
            "views-1": "7,70,2025-01-01\n7,71,\n8,,2025-01-01\n",
            "views-2": "9,70\nx,70\n9\n",
            "chapters": "70,5\n71,5\n72,6\n",
            "titles": "5,Knots, and how to tie them\n6,Sails\n,Nameless\n7,\n",
        },
    )
    # Viewer 7 watched the whole course (10 points), viewer 9 exactly half of it (2 points).
    assert lines == ["(12,Knots)"]
    assert unreadable == sorted(["8,,2025-01-01", "x,70", "9", ",Nameless", "7,"])


def test_keywords_exams_and_log(spark):
    lines, _ = _report("top_keywords", {"subtitles": "The tide, the moon\r\nTide!\n\n", "boring": "the\n"})
    assert lines == ["(2,tide)", "(1,moon)"]
    header = "subject,year,score\n"
    lines, _ = _report("exam_years", {"exams": header + 'Modern Art,2011,"a\nb"\nModern Art, 2009,1\nModern Art,2001,1\nBotany,2012,1\n'})
    assert lines == [" 2009", "2011"]
    lines, _ = _report("log_level_summary", {"log": "WARN: a\nINFO: b\nWARN: c\nno level\n"})
    assert lines == ["key INFO has 1 elements", "key WARN has 2 elements", "2"]


def test_csv_fields_read_back_as_written(spark):
    values = [None, "", " padded ", 'a "quoted" word', "a,b", "two\nlines", "two\r\nlines", "\\", "end\\", '"', "\r"]
    path = f"{tempfile.mkdtemp(prefix='csv-')}/export"
    write_csv_with_header(spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, value string"), path)
    got = {int(r.id): r.value for r in read_csv_with_header(spark, path, breaks_in_fields=True).collect()}
    assert [got[i] for i in range(len(values))] == values
