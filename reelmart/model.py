"""The star schema: two staging tables, seven dimensions, four bridge tables and the revenue fact table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from reelmart.schema import Partitioning, TableSpec

# The six columns of a revenue report.
REPORT_COLUMNS = dict(
    id="string",
    report_date="date",
    title="string",
    revenue="bigint",
    theaters="int",
    distributor="string",
)

MAX_STAGED_RATINGS = 3

# Film document fields to stage, named as in the film service. Underscores separate nested path segments.
DOCUMENT_KEYS = (
    "Title Year Rated Released Runtime Genre Director Writer Actors Plot Language Country Awards Poster "
    "Ratings_0_Source Ratings_0_Value Ratings_1_Source Ratings_1_Value Ratings_2_Source Ratings_2_Value "
    "Metascore imdbRating imdbVotes imdbID Type DVD BoxOffice Production Website Response"
).split()

# Sort order of reports within a delivery: source file (empty for feeds without files), then row number.
REPORT_ORDER = ("source_file", "row_no")

STG_REVENUES = TableSpec(
    "stg_revenues",
    dict(source_file="string", row_no="bigint", **REPORT_COLUMNS),
    uuids=("id",),
)

STG_MOVIES = TableSpec(
    "stg_movies",
    dict(response_id="bigint", **{key.lower(): "string" for key in DOCUMENT_KEYS}),
)

DIM_DATE = TableSpec(
    "dim_date",
    dict(date_id="int", full_date="date", year="int", month="int", day="int"),
    key=("date_id",),
    required=("full_date", "year", "month", "day"),
)

DIM_DISTRIBUTION = TableSpec(
    "dim_distribution",
    dict(distribution_id="bigint", distributor_name="string"),
    key=("distribution_id",),
    unique=("distributor_name",),
    required=("distributor_name",),
)

# These five columns form a film's natural key, so a changed runtime creates a second row with the same title.
FILM_ATTRIBUTES = ("title", "release_year", "rated", "released", "runtime")

DIM_MOVIES = TableSpec(
    "dim_movies",
    dict(movie_id="bigint", **dict.fromkeys(FILM_ATTRIBUTES, "string")),
    key=("movie_id",),
    required=("title",),
)

FACT_REVENUE = TableSpec(
    "fact_revenue",
    dict(
        revenue_id="string",
        movie_id="bigint",
        date_id="int",
        distribution_id="bigint",
        revenue="bigint",
        theaters="int",
    ),
    key=("revenue_id",),
    required=("movie_id", "date_id", "distribution_id", "revenue"),
    parents=(DIM_MOVIES, DIM_DATE, DIM_DISTRIBUTION),
    partitioning=Partitioning("revenue_year", "date_id div 10000"),
    uuids=("revenue_id",),
    audit=dict(
        delivery="string", source_file="string", row_no="bigint", report_hash="bigint"
    ),
)


@dataclass(frozen=True)
class MultiValuedAttribute:
    """A delimited list stored in one document ``column``, and the dimension and bridge tables it populates.

    Values are always trimmed. If ``drop_dots`` is set, periods are removed first. Values that match one
    of the ``placeholders`` are excluded.
    """

    name: str
    column: str
    separator: str = ","
    drop_dots: bool = False
    placeholders: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @cached_property
    def dimension(self) -> TableSpec:
        return TableSpec(
            f"dim_{self.name}",
            {self.id_column: "bigint", self.name_column: "string"},
            key=(self.id_column,),
            unique=(self.name_column,),
            required=(self.name_column,),
        )

    @cached_property
    def bridge(self) -> TableSpec:
        """Bridge table between this attribute's dimension and the film dimension."""
        return TableSpec(
            f"bridge_movie_{self.name}",
            {"movie_id": "bigint", self.id_column: "bigint"},
            key=("movie_id", self.id_column),
            parents=(DIM_MOVIES, self.dimension),
        )

    @cached_property
    def title_bridge(self) -> TableSpec:
        """Bridge table keyed by title, for attributes that don't depend on the version of a film."""
        return TableSpec(
            f"bridge_title_{self.name}",
            {"title_key": "string", self.id_column: "bigint"},
            key=("title_key", self.id_column),
            parents=(self.dimension,),
        )


GENRES = MultiValuedAttribute("genre", "genre", drop_dots=True)
DIRECTORS = MultiValuedAttribute("director", "director")
WRITERS = MultiValuedAttribute("writer", "writer")
ACTORS = MultiValuedAttribute("actor", "actors")

CREDIT_LISTS = (DIRECTORS, WRITERS, ACTORS)
MEMBER_LISTS = (GENRES, *CREDIT_LISTS)

MEMBER_DIMENSIONS = tuple(attribute.dimension for attribute in MEMBER_LISTS)
BRIDGES = tuple(attribute.bridge for attribute in MEMBER_LISTS)

# Tables that are loaded incrementally with each delivery.
LOADED_TABLES = (
    DIM_DISTRIBUTION,
    DIM_MOVIES,
    *MEMBER_DIMENSIONS,
    *BRIDGES,
    FACT_REVENUE,
)
ALL_TABLES = (STG_REVENUES, STG_MOVIES, DIM_DATE, *LOADED_TABLES)
TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}
