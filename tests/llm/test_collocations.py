"""Phrase mining against a count of every phrase of every text."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm import collocations


def test_no_words_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("", "en"), (" \t.", "en"), ("one", "en")], "text string, lang string")
    assert collocations.collocations(docs).isEmpty()
    assert collocations.collocations(docs.where("false")).isEmpty()
