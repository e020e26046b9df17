"""Prepare text corpora for language-model training. Nothing else in tripwake imports this."""

from tripwake.session import register_module_by_value

register_module_by_value(__name__)
