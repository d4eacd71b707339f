"""Show-note text jobs over the notes_lines table."""

from __future__ import annotations

from spinlog.jobs.playlog import clean_play_log
from spinlog.plans import mentions, text
from spinlog.sources.tables import read_table


def notes(spark, data_dir):
    return read_table(spark, data_dir, "notes_lines")


def normalize_lines(spark, data_dir):
    return text.normalize_lines(notes(spark, data_dir))


def tokenize_lines(spark, data_dir):
    return text.tokenize_lines(normalize_lines(spark, data_dir))


def line_stats(spark, data_dir):
    return text.line_stats(notes(spark, data_dir))


def first_words(spark, data_dir):
    return text.first_words(notes(spark, data_dir))


def word_count(spark, data_dir):
    return text.word_count(tokenize_lines(spark, data_dir))


def top_words(spark, data_dir, k: int = 15):
    return text.top_words(notes(spark, data_dir), k)


def station_top_words(spark, data_dir, k: int = 10):
    return text.station_top_words(notes(spark, data_dir), k)


def note_artist_mentions(spark, data_dir):
    return mentions.note_artist_mentions(notes(spark, data_dir), clean_play_log(spark, data_dir))
