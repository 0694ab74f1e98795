"""Builders for small test corpora. All words, hosts and documents are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "aa": "ka ta na ma ra sa la pa".split(),
    "oo": "bol dor fom gon hop lox mok wok".split(),
    "üü": "grü tsü plü schü knü zü vü brü".split(),
}


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def prose(rng: Random, count: int, language: str = "aa") -> str:
    """Generate ``count`` random words, grouped into nine-word sentences."""
    tokens = words(rng, count, language)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def replace_random_words(rng: Random, original: list[str], count: int) -> list[str]:
    indices = set(rng.sample(range(len(original)), count))
    return [
        words(rng, 1, "oo")[0] if i in indices else word
        for i, word in enumerate(original)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("clash") for name in names})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
