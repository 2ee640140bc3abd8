"""Table cells from a corpus of HTML pages, one row per cell.

Pages are parsed where they are stored: ``mapInPandas`` hands each task Arrow batches of
(page id, html) and a small standard-library parser turns each page into cell rows. Only
the parser is Python; the corpus is partitioned and shuffled by Spark like any table.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

CELL_SCHEMA = "page_id long, table_no int, row_no int, col_no int, is_header boolean, text string"


class _CellParser(HTMLParser):
    """Collect (table, row, column, header, text) for every th/td cell, tables numbered in document order.

    A cell ends at its end tag or, without one, at the next cell, row or end of its table. A
    table inside a cell has cells of its own; their text is not repeated in the outer cell.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells: list[tuple[int, int, int, bool, str]] = []
        self._tables: list[dict] = []
        self._next_table = 0

    def _end_cell(self):
        t = self._tables[-1]
        if t["text"] is not None:
            self.cells.append((t["no"], t["row"], t["col"], t["header"], " ".join("".join(t["text"]).split())))
            t["text"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._tables.append({"no": self._next_table, "row": -1, "col": -1, "header": False, "text": None})
            self._next_table += 1
        elif tag in ("tr", "td", "th") and self._tables:
            self._end_cell()
            t = self._tables[-1]
            if tag == "tr":
                t["row"], t["col"] = t["row"] + 1, -1
            else:
                t["row"], t["col"] = max(t["row"], 0), t["col"] + 1
                t["header"], t["text"] = tag == "th", []

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table") and self._tables:
            self._end_cell()
            if tag == "table":
                self._tables.pop()

    def handle_data(self, data):
        if self._tables and self._tables[-1]["text"] is not None:
            self._tables[-1]["text"].append(data)

    def close(self):
        super().close()
        while self._tables:
            self._end_cell()
            self._tables.pop()


def page_cells(page_id: int, html: str | None) -> list[tuple]:
    """Cells of every table of one page: tags removed, entities decoded, whitespace collapsed."""
    if not html:
        return []
    p = _CellParser()
    p.feed(html)
    p.close()
    return [(page_id, *c) for c in sorted(p.cells)]


def table_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per (page, table, row, column) cell of every table in the pages' HTML."""

    def parse(batches):
        for b in batches:
            rows = []
            for pid, html in zip(b[id_col], b[html_col]):
                rows.extend(page_cells(int(pid), html))
            yield pd.DataFrame(rows, columns=["page_id", "table_no", "row_no", "col_no", "is_header", "text"])

    return pages.select(id_col, html_col).mapInPandas(parse, CELL_SCHEMA)
