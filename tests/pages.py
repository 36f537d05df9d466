"""Builders for synthetic wiki pages and API responses."""

import json

from tests.support import at

HEADERS = ("Name", "City", "Country", "Visitors in 2024")


def table(*rows, headers=HEADERS) -> str:
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def payload(html: str) -> str:
    return json.dumps({"parse": {"title": "Page", "text": {"*": html}}})


def make_response(
    response_id: int,
    html: str,
    title: str = "Page",
    hour: float = 0,
    status: int | None = 200,
) -> tuple:
    return response_id, title, at(hour), status, payload(html)
