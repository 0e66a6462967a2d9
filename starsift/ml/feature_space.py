"""Linear algebra on numeric and one-hot features, without laying the one-hot features out as columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, concat, expr, lit

from starsift.functions.expressions import double, quoted
from starsift.functions.text import fill_text
from starsift.ml.batches import matrix_to_arrays, arrays_to_matrix, sum_batches
from starsift.ml.steps import MISSING_PLACEHOLDER
from starsift.operators.columns import elementwise_sums
from starsift.operators.joins import LookupTable
from starsift.runtime import create_local_df


class Level(NamedTuple):
    """One category of one column. Its feature is `1 / scale` on the category's rows and 0 elsewhere."""

    column_name: str
    category: str
    scale: float
    variance: float


class Moments(NamedTuple):
    rows: int
    means: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """A row's coordinates, in order: its `numeric` columns, `rare_width` directions, and the dense `levels`.

    The dense levels are bounded in number. All other levels are rows of the table `rare`, whose
    `direction` says what each adds to the directions.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    levels: Sequence[Level] = ()
    rare: LookupTable | None = None
    rare_width: int = 0

    @property
    def names(self) -> list[str]:
        directions = (f"rare_levels_{number + 1}" for number in range(self.rare_width))
        return [
            *self.numeric,
            *directions,
            *(f"{level.column_name}_{level.category}" for level in self.levels),
        ]

    @property
    def directions(self) -> slice:
        """Where the directions lie among the coordinates; the dense levels follow them."""
        return slice(len(self.numeric), len(self.numeric) + self.rare_width)

    def moments(self, frame: DataFrame) -> Moments:
        """The means and the population covariance of the coordinates, in one pass."""
        first_level = self.directions.stop
        width = len(self.names)
        locate = self._level_locator()
        # Two extra coordinates: one that absorbs unknown levels, and the constant 1.
        side, read = width + 2, self._number_reader()

        def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
            products = total.reshape(side, side)
            numbers = read(batch["numbers"])
            ones = [*locate(batch["categories"]), np.full(len(numbers), side - 1)]
            products[:first_level, :first_level] += numbers.T @ numbers
            for positions, (number, values) in product(ones, enumerate(numbers.T)):
                products[:, number] += np.bincount(positions, values, side)
            for left, right in product(ones, repeat=2):
                np.add.at(total, left * side + right, 1.0)

        products = sum_batches(self._encoded(frame), side * side, accumulate).reshape(
            side, side
        )
        products[:first_level, first_level:] = products[first_level:, :first_level].T
        rows = int(products[-1, -1])
        means = products[-1, :width] / self._scales / max(rows, 1)
        mean_products = (
            products[:width, :width]
            / np.outer(self._scales, self._scales)
            / max(rows, 1)
        )
        return Moments(rows, means, mean_products - np.outer(means, means))

    def with_linear(
        self, frame: DataFrame, name: str, weights: np.ndarray, offset: float
    ) -> DataFrame:
        """Add one linear function of the coordinates, as a native expression."""
        summed = self.with_weighted_sums(
            frame, weights, {name: [*self.numeric, *self.categorical]}
        )
        return summed.withColumn(name, expr(f"{name} + {double(offset)}"))

    def with_weighted_sums(
        self, frame: DataFrame, weights: np.ndarray, sums: Mapping[str, Collection[str]]
    ) -> DataFrame:
        """For each named set of columns, add the part that they have in a linear function."""
        scaled = (weights / self._scales).tolist()
        terms = {
            name: [f"{double(weight)} * {quoted(name)}"]
            for name, weight in zip(self.numeric, scaled)
            if weight
        }
        sources = [
            source
            for source in self.categorical
            if any(source in columns for columns in sums.values())
        ]
        joined = self._with_rare(frame) if sources else frame
        for source in sources:
            place = self.categorical.index(source)
            rows = [
                (level.category, scaled[at])
                for at, level in self._levels_of(source)
                if scaled[at]
            ]
            dense_levels = create_local_df(
                frame.sparkSession, rows, f"_level{place} string, _weight{place} double"
            )
            same_level = fill_text(source, MISSING_PLACEHOLDER) == col(f"_level{place}")
            joined = joined.join(broadcast(dense_levels), same_level, "left")
            terms[source] = [f"coalesce(_weight{place}, 0D)"]
            if self.rare:
                along = f"array({', '.join(map(double, scaled[self.directions]))})"
                parts = f"zip_with(_rare{place}.direction, {along}, (x, weight) -> x * weight)"
                terms[source].append(
                    f"coalesce(aggregate({parts}, 0D, (sum, part) -> sum + part), 0D)"
                )

        formulas = []
        for name, columns in sums.items():
            own_terms = [term for source in columns for term in terms.get(source, [])]
            formulas.append(f"{' + '.join(own_terms) or '0D'} AS {name}")
        return joined.selectExpr(*map(quoted, frame.columns), *formulas)

    def with_projection(
        self, frame: DataFrame, name: str, weights: np.ndarray, offsets: np.ndarray
    ) -> DataFrame:
        """Add many linear functions, one per column of `weights`, as an array: a matrix product per batch."""
        projected = self._projector(weights, offsets)

        @arrow_udf("array<double>")
        def project(numbers: pa.Array, categories: pa.Array) -> pa.Array:
            return matrix_to_arrays(projected(numbers, categories))

        return (
            self._with_rare(frame)
            .withColumn(name, project(*self._encoding()))
            .drop(*self._rare_matches)
        )

    def level_sums(
        self, frame: DataFrame, weights: np.ndarray, offsets: np.ndarray
    ) -> DataFrame:
        """Per `column_name` and `category`, the `sums` of the projections of its rows. Each batch adds up its own."""
        projected = self._projector(weights, offsets)
        sources = list(self.categorical)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                scores = projected(batch["numbers"], batch["categories"]).T
                for place, source in enumerate(sources):
                    levels = pc.list_element(
                        batch["categories"], place
                    ).dictionary_encode()
                    sums = np.column_stack(
                        [
                            np.bincount(levels.indices.to_numpy(), score)
                            for score in scores
                        ]
                    )
                    names = pa.repeat(source, len(sums))
                    yield pa.record_batch(
                        {
                            "column_name": names,
                            "category": levels.dictionary,
                            "sums": matrix_to_arrays(sums),
                        }
                    )

        parts = self._encoded(frame).mapInArrow(
            task, "column_name string, category string, sums array<double>"
        )
        return elementwise_sums(
            parts, ["column_name", "category"], "sums[#]", len(offsets), "sums"
        )

    @property
    def _scales(self) -> np.ndarray:
        return np.array(
            [1.0] * self.directions.stop + [level.scale for level in self.levels]
        )

    @property
    def _rare_matches(self) -> list[str]:
        return (
            [f"_rare{place}" for place in range(len(self.categorical))]
            if self.rare
            else []
        )

    def _levels_of(self, source: str) -> list[tuple[int, Level]]:
        placed = enumerate(self.levels, self.directions.stop)
        return [(at, level) for at, level in placed if level.column_name == source]

    def _with_rare(self, frame: DataFrame) -> DataFrame:
        levels = (
            [lit(source), fill_text(source, MISSING_PLACEHOLDER)]
            for source in self.categorical
        )
        return (
            self.rare.attach_as(frame, dict(zip(self._rare_matches, levels)))
            if self.rare
            else frame
        )

    def _encoded(self, frame: DataFrame) -> DataFrame:
        return (
            self._with_rare(frame)
            .select(*self._encoding())
            .toDF("numbers", "categories")
        )

    def _encoding(self) -> tuple[Column, Column]:
        """A row as two arrays: its numeric columns followed by the direction of each level, and its categories."""
        values = ", ".join(f"double({quoted(name)})" for name in self.numeric)
        parts = [
            f"coalesce({match}.direction, array_repeat(0D, {self.rare_width}))"
            for match in self._rare_matches
        ]
        categories = ", ".join(
            f"coalesce(string({quoted(name)}), '{MISSING_PLACEHOLDER}')"
            for name in self.categorical
        )
        numbers = concat(
            *map(expr, [f"CAST(array({values}) AS array<double>)", *parts])
        )
        return numbers, expr(f"CAST(array({categories}) AS array<string>)")

    def _number_reader(self) -> Callable[[pa.Array], np.ndarray]:
        """Task code that gives the numeric coordinates of some rows, for which it adds up their levels' directions."""
        numeric = len(self.numeric)
        matches = len(self._rare_matches)

        def read(numbers: pa.Array) -> np.ndarray:
            values, directions = np.hsplit(arrays_to_matrix(numbers), [numeric])
            return (
                np.hstack([values, sum(np.hsplit(directions, matches))])
                if matches
                else values
            )

        return read

    def _projector(
        self, weights: np.ndarray, offsets: np.ndarray
    ) -> Callable[[pa.Array, pa.Array], np.ndarray]:
        """Task code that gives some linear functions of the rows in the two arrays of `_encoding`."""
        padded = np.vstack([weights / self._scales[:, None], np.zeros(len(offsets))])
        read = self._number_reader()
        locate = self._level_locator()

        def project(numbers: pa.Array, categories: pa.Array) -> np.ndarray:
            values = read(numbers)
            projected = values @ padded[: values.shape[1]] + offsets
            for positions in locate(categories):
                projected += padded[positions]
            return projected

        return project

    def _level_locator(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Task code that gives, for each categorical column, the coordinate of every row's level."""
        unknown = len(self.names)
        known = [
            {level.category: at for at, level in self._levels_of(source)}
            for source in self.categorical
        ]

        def locate(categories: pa.Array) -> Iterator[np.ndarray]:
            for place, positions in enumerate(known):
                found = pc.index_in(
                    pc.list_element(categories, place),
                    pa.array(list(positions), pa.string()),
                )
                yield np.array([*positions.values(), unknown])[
                    found.fill_null(-1).to_numpy()
                ]

        return locate
