"""The catalogue hierarchy: a track has a genre and an album, and an album has an artist."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from tillroll.operators.joins import lookup_join
from tillroll.operators.shuffles import repartition_if_large
from tillroll.sources.store import Store


@dataclass(frozen=True)
class CatalogueLevel:
    """One level of the hierarchy, defined by its table and display name column."""

    table: str
    name_column: str = "name"

    @property
    def key(self) -> str:
        return f"{self.table}_id"

    @property
    def name(self) -> str:
        """The table-prefixed alias of the name column, such as ``album_title``."""
        return f"{self.table}_{self.name_column}"

    @property
    def category(self) -> str:
        return self.table.capitalize()


TRACK = CatalogueLevel("track")
ALBUM = CatalogueLevel("album", "title")
ARTIST = CatalogueLevel("artist")
GENRE = CatalogueLevel("genre")


def get_tracks(store: Store, *columns: str) -> DataFrame:
    """Return ``track_id`` and the given columns, dropping the track table's duplicate rows."""
    tracks = store["track"].withColumnRenamed(TRACK.name_column, TRACK.name)
    return _deduplicate_tracks(tracks.select("track_id", *columns))


def _deduplicate_tracks(tracks: DataFrame) -> DataFrame:
    return repartition_if_large(tracks, "track_id").distinct()


def names(store: Store, level: CatalogueLevel) -> DataFrame:
    """Return the id and name of each item at a catalogue level."""
    if level == TRACK:
        return get_tracks(store, TRACK.name)
    return store[level.table].select(
        level.key, col(level.name_column).alias(level.name)
    )


def count_distinct_genres(store: Store) -> int:
    """Count distinct genre ids in the track table, including those missing from the genre table."""
    return store["track"].agg(count_distinct("genre_id")).first()[0]


def map_tracks_to_items(
    store: Store, level: CatalogueLevel, *, listed: bool = True
) -> DataFrame:
    """Map each ``track_id`` to its genre, album or artist id, dropping tracks without one.

    If ``listed`` is true, that id must also exist in its dimension table.
    """
    child_level = ALBUM if level == ARTIST else TRACK
    child_table = store[child_level.table]
    mapping = child_table.filter(col(level.key).isNotNull()).select(
        child_level.key, level.key
    )
    if listed:
        valid_keys = store[level.table].select(level.key)
        mapping = lookup_join(
            mapping, valid_keys, level.key, "semi", keys_from=child_table
        )
    if level == ARTIST:
        tracks = store["track"].select("track_id", "album_id")
        mapping = lookup_join(tracks, mapping, "album_id", keys_from=store["track"])
    return _deduplicate_tracks(mapping.select("track_id", level.key))


def denormalize_catalogue(store: Store, *track_columns: str) -> DataFrame:
    """Return one row per track with the id and name of its album, artist and genre, or nulls.

    ``album_listed``, ``artist_listed`` and ``genre_listed`` are true where the lookup matched.
    """
    artists = names(store, ARTIST).withColumn("artist_listed", lit(True))
    genres = names(store, GENRE).withColumn("genre_listed", lit(True))
    albums = store["album"].withColumnRenamed(ALBUM.name_column, ALBUM.name)
    albums = lookup_join(albums, artists, "artist_id", "left", keys_from=store["album"])
    albums = albums.withColumn("album_listed", lit(True))
    tracks = get_tracks(store, "album_id", "genre_id", *track_columns)
    tracks = lookup_join(tracks, genres, "genre_id", "left", keys_from=store["track"])
    return lookup_join(tracks, albums, "album_id", "left", keys_from=store["track"])
