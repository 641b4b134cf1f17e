"""Synthetic annotated sentences for training, since real PII is often unavailable.

Each sentence is built around one generated value: PII in a common format, or a hard negative that
resembles it. In a template, ``#`` is a random digit, ``~`` a random hex digit, ``?`` a random
letter and ``!`` the Luhn check digit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    lower,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from hashpulse.llm.personal_data.candidates import extract_digits, luhn_remainder


class TemplateFamily(NamedTuple):
    """Value, prefix and suffix templates for one PII ``kind`` (``None`` for negative examples).

    Alternatives are separated by ``|``.
    """

    kind: str | None
    shapes: str
    leads: str
    trails: str = ".|, thanks| and"


TEMPLATE_FAMILIES = (
    TemplateFamily(
        "email",
        "????.??##@?????.com|????? [at] ?????? [dot] org|??????(at)????.net|"
        "???.???? at ????? dot com|???? AT ???? DOT ?? DOT uk",
        "e-mail: |write to |contact |reach me: ",
    ),
    TemplateFamily(
        "ip",
        "1##.##.1#.##|2001:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~|fe80::~~~~:~~~~:~~~~|2a0#:~~~~::~~",
        "IP |client address |login from |host ",
    ),
    TemplateFamily(
        "card",
        "4##############!|5### #### #### ###!|4###-####-####-###!|5###.####.####.###!|"
        "37## ###### ####!|6011###########!|4###############|5### #### #### ####",
        "card |Visa no. |credit card: |Karte |tarjeta ",
        ".| ##/##| ###| 4###############",
    ),
    TemplateFamily(
        "phone",
        "+1 (###) ###-####|+44 ## #### ####|+49 ### #######|+3# ### ### ###",
        "phone: |call |Tel. |mobile ",
        ".| or| 1##.##.1#.##| ################",
    ),
    TemplateFamily(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|0## #### ####|0###/#######|0# ## ## ## ##",
        "phone: |call |Tel. |mobile |fax |téléphone ",
    ),
    TemplateFamily(
        None,
        "#########|############|##################|1###############|###-#######|##-####-####|"
        "978-#-###-#####-#|####-####-####|####-######",
        "order |invoice no. |ISBN |serial |tracking id |ticket #|part |item/|key=",
    ),
    TemplateFamily(
        None,
        "1#########|1############|########|## ### ###|### ### ###|###.###.###|19##-20##|"
        "19## 19## 20## 20##|20##-0#-1# ##|#.############",
        "timestamp |total |population |$|years |date ",
        " bytes| EUR| views| people| ms|.",
    ),
    TemplateFamily(
        None,
        "1#.#.1####.###|#.#.3##.####|1#:##:##|0#:##:##:###|~~:~~:~~|???? at ?????.com|"
        "?????? at ???.??????.org|+# ###|+##.###",
        "version |build |time |look |more ",
    ),
)
NEUTRAL_PREFIXES = "|????? ??? |??????. |?? ????, |????\n"
NEUTRAL_SUFFIXES = "| ???? ??????|. ?????|\n???"


def generate_synthetic_sentences(spark: SparkSession, n_rows: int = 6_000) -> DataFrame:
    """Generate ``n_rows`` deterministic rows of ``text`` and its ground-truth ``spans``."""

    def random_int(salt: str, upper_bound: Column | int, *extra_keys: Column) -> Column:
        return pmod(xxhash64("id", lit(salt), *extra_keys), lit(upper_bound)).cast(
            "int"
        )

    def render_template(name: str, choices: Column) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            return (
                when(char == "#", random_int(name, 10, index).cast("string"))
                .when(char == "~", lower(F.hex(random_int(name, 16, index))))
                .when(char == "?", F.char(ord("a") + random_int(name, 26, index)))
                .otherwise(char)
            )

        templates = split(choices, r"\|")
        chars = split(templates[random_int(name, size(templates))], "")
        return array_join(transform(chars, fill_placeholder), "").alias(name)

    def render_context(name: str, cue_col: str, neutral_templates: str) -> Column:
        use_cue = random_int(f"plain {name}", 2) == 0
        return render_template(
            name, when(use_cue, col(cue_col)).otherwise(neutral_templates)
        )

    def to_struct(family: TemplateFamily) -> Column:
        fields = family._asdict().items()
        return struct(
            *[lit(value).cast("string").alias(name) for name, value in fields]
        )

    family = array(*map(to_struct, TEMPLATE_FAMILIES))[
        random_int("family", len(TEMPLATE_FAMILIES))
    ]
    base_df = spark.range(n_rows, numPartitions=2).withColumn("family", family)
    parts_df = base_df.select(
        "family.kind",
        render_context("lead", "family.leads", NEUTRAL_PREFIXES),
        render_template("value", col("family.shapes")),
        render_context("trail", "family.trails", NEUTRAL_SUFFIXES),
    )
    check_digit = (
        10 - luhn_remainder(extract_digits(translate("value", "!", "0")))
    ) % 10
    text = concat(
        "lead", replace("value", lit("!"), check_digit.cast("string")), "trail"
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda s: s.kind.isNotNull())
    return parts_df.select(text.alias("text"), spans.alias("spans"))
