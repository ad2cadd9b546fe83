"""Traffic rules: UTM parsing against the standard library, attribution branches, session ids."""

from __future__ import annotations

import hashlib
from urllib.parse import parse_qs, urlsplit
from hypothesis import strategies as st

from tillroll.functions.lookups import UTM_KEYS

from tests.rows import orders, shops


def expected_tags(url):
    """The UTM tags as the standard library reads them (parse_qs drops blank values)."""
    if url is None:
        return {k: "" for k in UTM_KEYS}
    before_fragment = url.split("#", 1)[0]
    query = before_fragment.split("?", 1)[1] if "?" in before_fragment else ""
    params = parse_qs(query)
    tags = {k: params.get(k, [""])[0] for k in UTM_KEYS}
    if params.get("fbclid", [""])[0]:
        for key, value in {"utm_source": "facebook", "utm_medium": "social",
                           "utm_campaign": "facebook_organic"}.items():
            tags[key] = tags[key] or value
    return tags


PIECES = st.sampled_from(["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "fbclid", "x",
                          "=", "&", "?", "#", "%", "%20", "%C3%A9", "%ZZ", "%E9", "+", "a", "Fb", "UTM_SOURCE",
                          "caf%C3", " ", "100%", "%2B", "%3D", "%26"])


def test_urlsplit_agrees_on_query_start():
    assert urlsplit("/p?a=1#f?b=2").query == "a=1"
