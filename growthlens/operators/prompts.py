"""Prompt text for the text models, built as Spark expressions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthlens.functions.formatting import plain_number

NO_DESCRIPTION = "No description was provided for this app."
UNKNOWN = "Unknown"

APP_ROLE = "You are a senior mobile-app market analyst who writes short, concrete findings."

APP_EXAMPLE = (
    "Example\n"
    "App: Budget Buddy | Category: FINANCE | Rating: 4.4 | Reviews: 18200 | Installs: 500000 | Price: 0\n"
    "User engagement:\n- Daily reminders keep users returning\n- Strong ratings for a finance app\n"
    "- Reviews mention easy setup\n"
    "Market competitiveness:\n- Crowded category led by bank apps\n- Free price lowers switching cost\n"
    "- Niche focus on students\n"
    "Monetization potential:\n- Premium reports subscription\n- Partner offers for savings accounts\n"
    "- Ad-free upgrade"
)

APP_TASK = (
    "Write three bullet points each on user engagement, market competitiveness and monetization "
    "potential for the app below, in the same format as the example."
)


def _num(c: str) -> Column:
    return F.coalesce(plain_number(F.col(c)), F.lit("0"))


def app_prompt(
    name: str = "App",
    category: str = "Category",
    rating: str = "Rating",
    reviews: str = "Reviews",
    installs: str = "Installs",
    price: str = "Price",
    description: str = "description",
) -> Column:
    """The market-insight prompt of one app row.

    A missing name or category reads 'Unknown', missing numbers read 0 and a missing
    description is replaced by a fixed sentence. Numbers never use exponent notation.
    """
    reviews_text = F.coalesce(F.col(reviews).cast("string"), F.lit("0"))
    desc = F.coalesce(F.col(description), F.lit(NO_DESCRIPTION))
    return F.concat(
        F.lit(APP_ROLE + "\n\n" + APP_EXAMPLE + "\n\n" + APP_TASK + "\n\n"),
        F.lit("App: "), F.coalesce(F.col(name), F.lit(UNKNOWN)),
        F.lit("\nCategory: "), F.coalesce(F.col(category), F.lit(UNKNOWN)),
        F.lit("\nRating: "), _num(rating),
        F.lit("\nReviews: "), reviews_text,
        F.lit("\nInstalls: "), _num(installs),
        F.lit("\nPrice: "), _num(price),
        F.lit("\nDescription: "), desc,
        F.lit("\n"),
    )


CREATIVE_TASK = (
    "You write direct-to-consumer ad copy. For the product category below, write three ad "
    "headlines of at most 12 words each, one meta description of at most 160 characters and "
    "one product-page sentence about the main benefit. Answer only with JSON of the form "
    '{"headlines": ["...", "...", "..."], "meta": "...", "pdp": "..."}.'
)


def creative_prompt(category: str = "seo_category") -> Column:
    """The ad-copy prompt of one SEO category; the same category always gives the same text."""
    return F.concat(F.lit(CREATIVE_TASK + "\n\nCategory: "), F.col(category), F.lit("\n"))
