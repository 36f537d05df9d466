"""MediaWiki and GeoNames clients. ``operators.calls`` handles parallelism, rate limiting and retries."""

import json
import sys
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark import cloudpickle

from footfall.operators.calls import QuotaExceeded

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIKI_API = "https://en.wikipedia.org/w/api.php"
PLACE_SEARCH_API = "https://secure.geonames.org/searchJSON"

# GeoNames error codes for exceeding the daily, hourly or weekly quota.
QUOTA_ERROR_CODES = (18, 19, 20)

# Fetches a URL and returns the HTTP status and response body.
Transport = Callable[[str], tuple[int, str]]


@dataclass(frozen=True)
class Http:
    """Default HTTP transport. Public APIs expect a user agent that includes contact details."""

    user_agent: str = "footfall"
    timeout_seconds: float = 30

    def __call__(self, url: str) -> tuple[int, str]:
        try:
            response = urlopen(
                Request(url, headers={"User-Agent": self.user_agent}),
                timeout=self.timeout_seconds,
            )
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class WikiClient:
    """Fetches a rendered page from a MediaWiki API, following the wiki's redirects."""

    api_url: str = WIKI_API
    transport: Transport = Http()

    def __call__(self, title: str) -> dict:
        query = urlencode(
            {
                "action": "parse",
                "page": title,
                "prop": "text",
                "format": "json",
                "redirects": 1,
            }
        )
        status, body = self.transport(f"{self.api_url}?{query}")
        return {"http_status": status, "payload": body}


@dataclass(frozen=True)
class GeoNamesClient:
    """Looks up a city with the GeoNames free-text search, using the top match."""

    account: str
    api_url: str = PLACE_SEARCH_API
    transport: Transport = Http()

    def __call__(self, *names: str) -> dict:
        """Search by place names, such as city and country. On failure, ``reply_text`` holds the reason."""
        query = urlencode(
            {"q": ", ".join(names), "maxRows": 1, "username": self.account}
        )
        status, body = self.transport(f"{self.api_url}?{query}")
        response = json.loads(body) if body.startswith("{") else {}
        error = response.get("status", {})
        if (
            status == HTTPStatus.TOO_MANY_REQUESTS
            or error.get("value") in QUOTA_ERROR_CODES
        ):
            raise QuotaExceeded(error.get("message"))
        if status == HTTPStatus.OK and response.get("geonames"):
            return {"ok": True, "population": response["geonames"][0].get("population")}
        reason = "No such place" if "geonames" in response else f"HTTP status {status}"
        return {"ok": False, "reply_text": error.get("message", reason)}
