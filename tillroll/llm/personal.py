"""Finding personal data and credentials in texts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Credentials have no fixed form, so several weak labelers vote on every
candidate string: its shape, a word list for the text before it, and the
marks around it. Expectation-maximisation estimates from the votes alone how reliable
each labeler is; the resulting probabilities train a classifier over the form of
the string, which decides. Votes and forms take few values, so their counts
are small tables at any corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

# Each pattern starts at the first character of a run and never gives back what it
# took, so long runs without a match are read once. \G lets a match follow the last one at once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# An equals sign belongs to a credential only as padding at its end; what stands before name=value is a name.
SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+=*+(?![A-Za-z0-9_/+@-]|\.[A-Za-z0-9])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone")

# Words that announce a credential.
CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer"
CONTEXT = 24
# Matches that are placed in one go.
RUN = 64


def _matches(text: Column, pattern: str) -> Column:
    """Start in code points and text of each match, from left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,value:string>>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        return F.struct((start + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"), F.when(
            x["value"].isNull(), done["found"]).otherwise(
                F.concat(done["found"], F.array(F.struct(start.alias("start"), x["value"].alias("value"))))).alias("found"))

    # Every step copies the list it adds to, so lists are kept short and joined at the end. The pairs
    # are passed on as the only element of an array, as they would be searched anew for each run otherwise.
    runs = F.flatten(F.transform(F.array(pairs), lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / RUN).cast("int")),
        lambda run: F.slice(whole, run * RUN + 1, F.lit(RUN)))))
    placed = F.aggregate(
        runs, F.array(F.struct(F.lit(0).alias("at"), none.alias("found"))),
        lambda done, run: F.concat(done, F.array(F.aggregate(
            run, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found")), place))),
        lambda done: F.flatten(F.transform(done, lambda run: run["found"])))
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = F.reverse(_digits(value))
    doubled = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                       lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0)) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"),
    "card": lambda value: F.length(_digits(value)).between(13, 19) & F.when(
        F.length(_digits(value)) <= 19, _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _spans(text: Column, kind: str, pattern: str) -> Column:
    kept = F.filter(_matches(text, pattern), lambda m: CHECKS[kind](m["value"]))
    return F.transform(kept, lambda m: F.struct(m["start"], (m["start"] + F.length(m["value"])).alias("end")))


def _candidates(text: Column) -> Column:
    """Strings that could be credentials, with the votes on them and their form."""
    def describe(m: Column) -> Column:
        # The text just before the candidate, without looking before the text's start.
        ahead = F.least(m["start"], F.lit(CONTEXT))
        before = F.lower(F.substring(text, m["start"] - ahead + 1, ahead))
        after = F.substring(text, m["start"] + F.length(m["value"]) + 1, F.lit(1))
        value, size = m["value"], F.length(m["value"])
        votes = F.concat(*(F.when(rule, "1").otherwise("0") for rule in (
            value.rlike(r"^(?:[0-9a-fA-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})\z"),
            before.rlike(CREDENTIAL_WORDS),
            before.rlike(r"[=:]\s*[\"']?\z") | (after.isin('"', "'") & before.rlike("[\"']\\z")))))
        form = F.concat_ws("/", F.least(F.floor(size / 8), F.lit(8)),
                           F.floor(4 * F.length(_digits(value)) / size), before.rlike("[\"'=:]\\s*\\z"))
        return F.struct(m["start"], (m["start"] + size).alias("end"), votes.alias("votes"), form.alias("form"))

    lettered = F.filter(_matches(text, SECRET), lambda m: m["value"].rlike("[A-Za-z]"))
    return F.transform(lettered, describe)


def label_probabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a candidate is real for every combination of votes.

    ``counts`` maps votes such as ``"101"`` to how often they occur. Starts from
    the share of labelers in favour and alternates between estimating each labeler's hit and
    false-alarm rates and the probabilities that follow from them.
    """
    chance = {votes: 0.1 + 0.8 * votes.count("1") / len(votes) for votes in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        real = sum(n * chance[votes] for votes, n in counts.items())
        rates = []
        for labeler in range(len(next(iter(counts), ""))):
            yes = {votes: n for votes, n in counts.items() if votes[labeler] == "1"}
            hits = sum(n * chance[votes] for votes, n in yes.items())
            rates.append(((hits + 1) / (real + 2), (sum(yes.values()) - hits + 1) / (total - real + 2)))
        for votes in counts:
            odds = (real + 1) / (total - real + 1)
            for vote, (hit, alarm) in zip(votes, rates):
                odds *= hit / alarm if vote == "1" else (1 - hit) / (1 - alarm)
            chance[votes] = odds / (1 + odds)
    return chance


def _accepted_forms(found: DataFrame) -> list[str]:
    """Forms whose candidates are more likely real than not, learnt from the votes on them."""
    seen = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.form").count().collect()
    by_votes: dict[str, int] = {}
    for row in seen:
        by_votes[row["votes"]] = by_votes.get(row["votes"], 0) + row["count"]
    chance = label_probabilities(by_votes)
    # Naive Bayes over the parts of a form: log odds of each part, weighted by the probabilities.
    real, other = {}, {}
    for row in seen:
        p = chance[row["votes"]]
        for part in enumerate(row["form"].split("/")):
            real[part] = real.get(part, 0.5) + row["count"] * p
            other[part] = other.get(part, 0.5) + row["count"] * (1 - p)
    share = sum(by_votes[v] * chance[v] for v in by_votes)
    prior = math.log((share + 1) / (sum(by_votes.values()) - share + 1))
    n_real, n_other = share + 1, sum(by_votes.values()) - share + 1
    score = lambda form: prior + sum(
        math.log(real[part] / n_real) - math.log(other[part] / n_other) for part in enumerate(form.split("/")))
    return sorted({row["form"] for row in seen if score(row["form"]) > 0})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the pattern spans) and spans
    (all spans, credentials last). A span is written kind:start:end in code
    points with the end excluded; spans are ordered by kind and start and joined by commas. A null or empty text has none.
    Repeated rows are reported each. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<start:int,end:int>>")
    possible = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    found = materialize(docs.select(
        "doc_id", *(F.when(possible[kind], _spans(text, kind, patterns[kind])).otherwise(none).alias(kind)
                    for kind in KINDS),
        F.when(digit, _candidates(text)).alias("candidates")), "personal")
    accepted = _accepted_forms(found)
    secrets = F.filter(F.coalesce("candidates", F.array().cast(found.schema["candidates"].dataType)),
                       lambda c: c["form"].isin(accepted) if accepted else F.lit(False))
    written = lambda kind, spans: F.transform(
        spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*(written(kind, F.col(kind)) for kind in KINDS))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, written("secret", secrets)), ",").alias("spans"))
