"""Extract candidate PII spans and vote on each with three lightweight labelers.

The regex labeler validates a span's format, the gazetteer looks up its parts in word lists, and the
context labeler checks the preceding words. A vote is 1 (PII), -1 (not PII) or 0 (abstain).
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgemart.llm.expressions import let, running

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 32

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """Alice Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel James Javier Jean Jennifer John José Juan Julia
    Jürgen Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary Michael Monika
    Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang"""
SURNAMES = """Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González
    Johnson Jones López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez
    Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"""
# Capitalized words indicating that a name refers to an organization, place or other non-person.
IMPERSONAL_WORDS = """Airport Avenue Bank City Company Corporation Foundation Hotel Inc Institute
    License Ltd Museum Public Road School Street University"""
STREET_WORDS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton web yahoo"
ROLE_ACCOUNTS = "admin info no-reply noreply postmaster sales support webmaster"
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
# Context words indicating that the following number or name is not PII.
IMPERSONAL_CUES = (
    "build invoice isbn model order part published release released serial version"
)


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return F.coalesce(part.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(value, r"\."), is_octet)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, idx_from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx_from_right % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    name: str
    # Candidates are the leftmost matches. Possessive quantifiers keep matching linear and avoid
    # stack overflows on long runs.
    pattern: str
    # Format check: true votes for PII, false votes against, null abstains.
    well_formed: Callable[[Column], Column]
    cues: str
    # Gazetteer patterns that vote for and against a candidate, respectively.
    listed: str = "(?!)"
    unlisted: str = "(?!)"
    # Base kinds are classified by format alone. Their votes still inform labeler reliability.
    is_base: bool = False
    has_digit: bool = True


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        cues="contact correo courriel e-mail email kontakt mail write",
        listed=rf"(?i)@{regex_alternation(MAIL_PROVIDERS)}\.",
        unlisted=f"(?i)^{regex_alternation(ROLE_ACCOUNTS)}@",
        is_base=True,
        has_digit=False,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        cues="address adresse client dirección host ip login",
        unlisted=r"^(0|127|255)\.",
        is_base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        listed="^(3[47]|4[0-9]|5[1-5]|6[05]).{12,21}$",
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        listed=rf"^\+{regex_alternation(CALLING_CODES)}",
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: F.when(value.rlike(r"^\(?[01]"), False).when(
            value.startswith("("), True
        ),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        unlisted=r"^\(?8(00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        cues="security social ssn",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        cues="account compte cuenta iban konto",
        listed=f"^{regex_alternation(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        lambda value: F.when(~value.rlike("(19|20)[0-9]{2}"), False),
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PiiKind(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        lambda value: F.when(value.startswith("0"), False),
        cues="address adresse dirección habite lives resides vive wohnt",
        listed=f" {regex_alternation(STREET_WORDS)}$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        lambda value: F.when(value.rlike(r"(?:^| )(\S++) \1(?: |$)"), False),
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        listed=f"(?:^| ){regex_alternation(GIVEN_NAMES)} | {regex_alternation(SURNAMES)}$",
        unlisted=f" {regex_alternation(IMPERSONAL_WORDS)}(?: |$)",
        has_digit=False,
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidate spans with their votes and features. Bind ``text`` with ``let`` first."""

    def find_all_kinds(has_digit: Column) -> Column:
        prefilters = {kind.name: has_digit for kind in PII_KINDS if kind.has_digit}
        prefilters["email"] = text.contains("@")
        spans_by_kind = (
            F.when(
                prefilters.get(kind.name, F.lit(True)),
                _find_candidates_of_kind(text, kind),
            ).otherwise(F.array())
            for kind in PII_KINDS
        )
        return F.concat(*spans_by_kind)

    return let(text.rlike("[0-9]"), find_all_kinds)


def _find_candidates_of_kind(text: Column, kind: PiiKind) -> Column:
    """Find candidates of one kind. Spark omits match offsets, so sum the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )
            return running(lengths, operator.add)

        offsets = F.arrays_zip(
            end_offsets(F.length).alias("char"),
            end_offsets(F.octet_length).alias("byte"),
        )
        return F.transform(
            offsets, lambda end, i: _build_candidate(kind, matches[i], gaps[i], end)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_spans_if_matched
    )


def _build_candidate(kind: PiiKind, value: Column, gap: Column, end: Column) -> Column:
    left_context = F.lower(F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS))

    def follows_cue(cues: str) -> Column:
        return left_context.rlike(
            rf"(?<!\p{{L}}){regex_alternation(cues)}(\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    votes = F.array(
        F.coalesce(2 * kind.well_formed(value).cast("int") - 1, F.lit(0)),
        F.when(value.rlike(kind.unlisted), -1)
        .when(value.rlike(kind.listed), 1)
        .otherwise(0),
        F.when(follows_cue(IMPERSONAL_CUES), -1)
        .when(follows_cue(kind.cues), 1)
        .otherwise(0),
    )
    evidence = F.struct(
        F.lit(kind.name).alias("kind"),
        votes.alias("votes"),
        F.length(F.bin(F.length(value))).alias("log_length"),
        left_context.rlike(r"(^|[.!?\n])\s*\z").alias("opens_sentence"),
    )
    return F.struct(
        (end["char"] - F.length(value)).alias("start"),
        F.lit(PII_KINDS.index(kind)).alias("kind_order"),
        end["char"].alias("end"),
        (end["byte"] - F.octet_length(value)).alias("byte_start"),
        end["byte"].alias("byte_end"),
        F.lit(kind.is_base).alias("is_base"),
        evidence.alias("evidence"),
    )
