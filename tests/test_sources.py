"""Raw text files read into line tables with exact byte offsets."""

from __future__ import annotations

import os

from conftest import rows_of
from sparkmill.sources.lines import numbered_lines, read_text_files


def test_text_files_give_byte_offsets_and_numbers(spark, scratch):
    files = {"a/one.txt": ["héllo wörld", "", "  tab\tline\r", "last"],
             "b/two.txt": ["😀 x", "y"]}
    want = []
    for name, lines in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        pos = 0
        for text in lines:
            want.append((name, pos, text))
            pos += len(text.encode("utf-8")) + 1
    table = read_text_files(spark, os.path.join(scratch, "*", "*.txt"), root=scratch)
    assert rows_of(table) == sorted(want)
    numbered = rows_of(numbered_lines(table), "src_file", "line_no", "n_bytes")
    assert numbered == sorted((f, i + 1, len(t.encode("utf-8")))
                              for f, lines in files.items() for i, t in enumerate(lines))
