"""Prepare text corpora for training language models: filter, deduplicate, mix and encode."""

from footfall.session import register_pickle_by_value

register_pickle_by_value(__name__)
