"""Fixed business lookups. Values must stay as listed for results to match the stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories in priority order, each with the keywords that select it.
CATEGORY_KEYWORDS = [
    ("shirt", ["shirt", "t-shirt", "tee"]),
    ("hoodie", ["hoodie", "sweatshirt"]),
    ("mug", ["mug", "cup"]),
    ("poster", ["poster", "print"]),
    ("bag", ["bag", "tote"]),
    ("phone_case", ["case", "phone"]),
    ("sticker", ["sticker", "decal"]),
]
OTHER_CATEGORY = "other"

# Print provider ids and their names.
PROVIDER_NAMES = {
    39: "Printful",
    110: "SPOD",
    329: "Printify Express",
    1: "Gooten",
    3: "T-Shirt and Sons",
    5: "DJ (EU)",
    99: "Awkward Styles",
}

# Shipping country (exact text) to the visitor's timezone; anything else is UTC.
COUNTRY_TIMEZONES = {
    "United States": "America/New_York",
    "Canada": "America/Toronto",
    "United Kingdom": "Europe/London",
    "Germany": "Europe/Berlin",
    "France": "Europe/Paris",
    "Australia": "Australia/Sydney",
    "Japan": "Asia/Tokyo",
}
DEFAULT_TIMEZONE = "UTC"

# Country spellings that count as a domestic shipment (exact, case-sensitive).
DOMESTIC_COUNTRIES = ["United States", "US", "USA"]

# Long-format metric labels: wide column, platform, metric type, category, subcategory, description.
METRIC_LABELS = [
    ("shopify_sales", "Shopify", "Revenue", "Income", "Sales", "Gross sales from Shopify orders"),
    ("shopify_shipping", "Shopify", "Shipping", "Income", "Shipping", "Shipping revenue from Shopify orders"),
    ("shopify_orders", "Shopify", "Orders", "Volume", "Orders", "Number of Shopify orders"),
    ("shopify_aov", "Shopify", "AOV", "Performance", "Average", "Average order value"),
    ("new_customers", "Shopify", "New Customers", "Customers", "New", "Number of new customers"),
    ("returning_customers", "Shopify", "Returning Customers", "Customers", "Returning",
     "Number of returning customers"),
    ("meta_ad_spend", "Meta", "Ad Spend", "Expense", "Advertising", "Meta ads spending"),
    ("meta_impressions", "Meta", "Impressions", "Performance", "Reach", "Meta ads impressions"),
    ("meta_clicks", "Meta", "Clicks", "Performance", "Engagement", "Meta ads clicks"),
    ("meta_ctr", "Meta", "CTR", "Performance", "Rate", "Click-through rate"),
    ("meta_cpc", "Meta", "CPC", "Performance", "Cost", "Cost per click"),
    ("meta_roas", "Meta", "ROAS", "Performance", "ROI", "Return on ad spend"),
    ("printify_cogs", "Printify", "COGS", "Expense", "Cost of Goods", "Cost of goods sold from Printify"),
]

# The five UTM keys read from a landing URL (exact, case-sensitive).
UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
# Defaults filled in for Facebook click-id traffic when the tag is empty.
FBCLID_DEFAULTS = {"utm_source": "facebook", "utm_medium": "social", "utm_campaign": "facebook_organic"}


def literal_map(mapping: dict) -> Column:
    """A literal map column from a small fixed dictionary."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column, default: Column | str | None) -> Column:
    """``mapping.get(key, default)`` as an expression; the map is a compile-time literal."""
    found = F.try_element_at(literal_map(mapping), key)
    if default is None:
        return found
    return F.coalesce(found, default if isinstance(default, Column) else F.lit(default))
