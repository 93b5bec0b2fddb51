"""Result labels in the two supported languages, English and German.

An unknown language falls back to German, the timer's home language.
"""

from __future__ import annotations

# Label texts that appear in results, English and German.
LABELS: dict[str, dict[str, str]] = {
    "running": {"en": "running", "de": "läuft"},
    "untitled": {"en": "(untitled)", "de": "(ohne Titel)"},
    "without_customer": {"en": "— without customer —", "de": "— ohne Kunde —"},
    "no_issue": {"en": "— no issue —", "de": "— kein Issue —"},
    "empty": {"en": "(empty)", "de": "(leer)"},
    "no_body": {"en": "(no body)", "de": "(kein Body)"},
    "no_timer": {"en": "No timer running", "de": "Kein Timer aktiv"},
    "you": {"en": "You", "de": "Du"},
    "error": {"en": "Error", "de": "Fehler"},
}

LANGS = ("en", "de")


def label(key: str, lang: str) -> str:
    texts = LABELS[key]
    return texts.get(lang, texts["de"])


__all__ = ["LABELS", "LANGS", "label"]
