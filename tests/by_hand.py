"""Row-by-row, standard-library reference implementations of the page, CSV and load rules, used to verify Spark."""

import csv
import io
import json
import re
from collections import defaultdict
from contextlib import suppress
from decimal import Decimal
from html.parser import HTMLParser
from itertools import pairwise
from xml.etree.ElementTree import Element, SubElement

from footfall.functions.text import MISSING_TOKENS

CELLS = {"td", "th"}
SECTIONS = {"thead", "tbody", "tfoot"}
PARENTS = {
    **dict.fromkeys(CELLS, {"tr", *SECTIONS, "table"}),
    "tr": {*SECTIONS, "table"},
    **dict.fromkeys(SECTIONS, {"table"}),
}


def parse_payload(http_status, payload):
    """Parse an API response into (status, html)."""

    def reject_constant(constant):
        raise ValueError(constant)

    if http_status is None or 400 <= http_status <= 599:
        return "HTTP_ERROR", None
    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "BAD_JSON", None
    for key in ("parse", "text", "*"):
        value = value.get(key) if isinstance(value, dict) else None
    if not isinstance(value, str):
        return "NO_TEXT", None
    return ("OK", value) if value else ("EMPTY", None)


class ElementTreeParser(HTMLParser):
    """Build a tree of a page's visible elements. If ``is_cut`` (truncated), drop rows left unclosed at the end."""

    def __init__(self, html, is_cut=False):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)
        if not is_cut:
            self.close()
        for parent, node in pairwise(self.path if is_cut else []):
            if node.tag == "tr" and node in parent:
                parent.remove(node)

    def open_in_table(self):
        """Return the open tags starting at the innermost table, or all open tags if there is no table."""
        tags = [node.tag for node in self.path]
        return tags[
            max((i for i, tag in enumerate(tags) if tag == "table"), default=0) :
        ]

    def handle_starttag(self, tag, attrs):
        open_tags = self.open_in_table()
        if tag in PARENTS:
            if "table" not in open_tags:
                return
            while self.path[-1].tag not in PARENTS[tag]:
                self.path.pop()
            if tag in CELLS and self.path[-1].tag != "tr":
                self.handle_starttag("tr", [])
        elif tag == "table" and CELLS.isdisjoint(open_tags):
            self.handle_endtag("table")
        node = Element(tag, {name: value or "" for name, value in attrs})
        if tag != "style" and "display:none" not in node.get("style", "").replace(
            " ", ""
        ):
            self.path[-1].append(node)
        if tag == "br":
            node.text = "\n"
        elif tag != "img":
            self.path.append(node)

    def handle_endtag(self, tag):
        matching_tags = next(
            (group for group in (CELLS, SECTIONS) if tag in group), {tag}
        )
        if matching_tags.intersection(self.open_in_table()):
            while self.path.pop().tag not in matching_tags:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def tables(html, is_cut=False):
    """Return (matched, headers, body) for each non-empty table on the page."""
    parsed_tables = []
    for table in ElementTreeParser(html or "", is_cut).path[0].iter("table"):
        head = table.findall("thead/tr")
        body = [
            row
            for part in table
            for row in (
                [part] if part.tag == "tr" else part if part.tag == "tbody" else []
            )
        ]
        rows = (
            head + [row for row in body if row.tag == "tr"] + table.findall("tfoot/tr")
        )
        grid = {}
        for row_idx, row in enumerate(rows):
            for cell in (child for child in row if child.tag in ("td", "th")):
                col_idx = next(
                    column
                    for column in range(len(grid) + 1)
                    if (row_idx, column) not in grid
                )
                text = re.sub(r"\s\s+|[\r\n]", " ", "".join(cell.itertext()).strip())
                for row_offset in range(int(cell.get("rowspan", 1))):
                    for col_offset in range(int(cell.get("colspan", 1))):
                        grid.setdefault(
                            (row_idx + row_offset, col_idx + col_offset), text
                        )
        if not grid:
            continue
        columns = range(1 + max(column for _, column in grid))
        texts = [
            [grid.get((row_idx, column), "") for column in columns]
            for row_idx in range(len(rows))
        ]
        n_head = len(head) or next(
            (i for i, row in enumerate(rows) if row.find("td") is not None), len(rows)
        )
        headers = [
            " ".join(row[column] for row in texts[:n_head]) if n_head else str(column)
            for column in columns
        ]
        parsed_tables.append(
            (
                any("Visitors in 2024" in text for text in table.itertext()),
                headers,
                texts[n_head:],
            )
        )
    return parsed_tables


def select_listing_index(parsed_tables):
    """Return the index of the listing table: the first match, or the largest table if none matches."""
    matches = [index for index, table in enumerate(parsed_tables) if table[0]]
    sizes = [len(headers) * len(body) for _, headers, body in parsed_tables]
    return matches[0] if matches else sizes.index(max(sizes))


def missing_to_none(text):
    return None if text in MISSING_TOKENS else text


def visitors(cell):
    """Parse a visitors cell into (count, year)."""
    cell = re.sub(r"\[[0-9]+\]", "", cell or "")
    year = int((re.findall(r"\(([0-9]{4})\)", cell) or [2024])[0])
    number = (re.findall(r"[0-9,.]+", cell) or [""])[0]
    try:
        value = (
            float(number.replace(",", ".")) * 1e6
            if "million" in cell.lower()
            else float(number.replace(",", ""))
        )
    except ValueError:
        return None, year
    return (int(value) if value < 2**63 else None), year


def listing(html, is_cut=False):
    """Extract the listing as (status, body, rows), where each row is [name, city, country, visitors]."""
    parsed_tables = tables(html, is_cut)
    _, headers, body = (
        parsed_tables[select_listing_index(parsed_tables)]
        if parsed_tables
        else (None, [], [])
    )
    names = [header.strip().lower().replace(" ", "_") for header in headers]

    def find_column(*patterns):
        return next(
            (
                i
                for pattern in patterns
                for i, name in enumerate(names)
                if re.search(pattern, name)
            ),
            None,
        )

    positions = [find_column(f"^{word}$", word) for word in ("name", "city", "country")]
    visitors_idx = find_column(
        "^visitors_in_2024$", "^visitors$", "^(?=.*visitors)(?=.*(2024|year))"
    )
    used = [position for position in positions if position is not None]
    failures = {
        "NO_TABLE": not body,
        "NO_VISITOR_COLUMN": visitors_idx is None,
        "AMBIGUOUS": len(set(used)) < len(used),
    }
    for outcome, applies in failures.items():
        if applies:
            return outcome, body, []
    rows = [
        [
            None if i is None else missing_to_none(row[i])
            for i in (*positions, visitors_idx)
        ]
        for row in body
    ]
    return "OK", body, rows


def recover_rows(http_status, payload):
    """Return [name, city, country, visitors] rows, repairing truncated JSON by trying possible closing suffixes."""
    if parse_payload(http_status, payload)[0] == "HTTP_ERROR":
        return []
    for end in range(len(payload or ""), 0, -1)[:60]:
        for suffix in ("}}}", '"}}}'):
            with suppress(KeyError, TypeError, ValueError):
                page = json.JSONDecoder().raw_decode(payload[:end] + suffix)[0][
                    "parse"
                ]["text"]
                html = page if isinstance(page, str) else page["*"]
                padded_page = json.JSONDecoder().raw_decode(
                    payload[:end] + " " + suffix
                )[0]["parse"]["text"]
                return listing(html, is_cut=padded_page != page)[2]
    return []


def process_page(http_status, payload):
    """Parse and filter a page into (outcome, extracted row count, [(row_idx, name, city, country, count, year)])."""
    status, html = parse_payload(http_status, payload)
    outcome, body, rows = listing(html) if status == "OK" else ("FETCH_FAILED", [], [])
    if outcome != "OK":
        return outcome, len(body), []
    records = []
    for row_idx, (name, city, country, cell) in enumerate(rows):
        count, year = visitors(cell)
        if year == 2024 and (count or 0) > 1_250_000:
            records.append(
                (
                    row_idx,
                    name,
                    re.sub(r"\[[0-9]+\]", "", city or "").strip() or None,
                    country,
                    count,
                    year,
                )
            )
    return "OK" if records else "NO_ROWS_LEFT", len(body), records


def build_enriched_records(responses, gazetteer):
    """Join page rows to the gazetteer, giving (response_id, row_idx, name, city, country, count, year, population)."""
    populations = defaultdict(int)
    for _, city, country, population, _, _ in gazetteer:
        if None not in (city, country, population):
            key = city.strip().lower(), country.strip().lower()
            populations[key] = max(populations[key], population)

    def lookup_population(city, country):
        if city is None or country is None:
            return None
        city, country = city.lower(), country.lower()
        keys = [
            (part.strip(), country.strip()) for part in city.split(",") if part.strip()
        ]
        if "south kensington" in city and "london" in city:
            keys = [("london", "united kingdom")]
        if "vatican" in city and "vatican" in country:
            keys = [("rome", "italy")]
        return max((populations[key] for key in keys), default=0) or None

    return [
        (response_id, *row, lookup_population(row[2], row[3]))
        for response_id, _, _, http_status, payload in responses
        for row in process_page(http_status, payload)[2]
    ]


def whole_number(text, bits):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    value = Decimal(text)
    return int(value) if -(2 ** (bits - 1)) - 1 < value < 2 ** (bits - 1) else None


def parse_csv_records(files):
    """Parse CSV files into (file_id, record_no, name, city, country, count, year, population) records."""
    columns = {
        "name": None,
        "city": None,
        "country": None,
        "visitors_count": 64,
        "visitors_year": 32,
        "population": 64,
    }
    records = []
    for file_id, _, text in files:
        try:
            header, *lines = filter(
                None,
                csv.reader(
                    io.StringIO((text or "").removeprefix("\N{BOM}"), ""), strict=True
                ),
            )
        except (csv.Error, ValueError):
            continue
        if set(columns) - {"population"} <= set(header) and all(
            len(line) <= len(header) for line in lines
        ):
            for record_no, line in enumerate(lines, start=1):
                fields = dict(reversed(list(zip(header, line))))
                values = (
                    (
                        whole_number(fields.get(name), bits)
                        if bits
                        else missing_to_none(fields.get(name))
                    )
                    for name, bits in columns.items()
                )
                records.append((file_id, record_no, *values))
    return records


def load(records, cities, museums):
    """Return the cities and museums after a load, plus each inserted museum's source (its record's first field)."""
    cities, museums, sources = list(cities), list(museums), {}
    city_ids = {(name, country): id_ for id_, name, country, _ in cities}
    existing_keys = {(city_id, year, name) for _, name, _, year, city_id in museums}
    max_city_id, max_museum_id = (
        max((row[0] for row in table), default=0) for table in (cities, museums)
    )
    for source, _, name, city, country, count, year, population in sorted(
        records, key=lambda record: record[:2]
    ):
        if city is None or country is None:
            continue
        if (city, country) not in city_ids:
            city_ids[city, country] = max_city_id = max_city_id + 1
            cities.append((max_city_id, city, country, population))
        key = city_ids[city, country], year, name
        if None not in (name, count, year) and key not in existing_keys:
            existing_keys.add(key)
            max_museum_id += 1
            museums.append((max_museum_id, name, count, year, key[0]))
            sources[max_museum_id] = source
    return cities, museums, sources
