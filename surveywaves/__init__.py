"""Reconcile and analyse surveys whose column headers change from wave to wave."""

from surveywaves.operators.layout import Layout, resolve_layout
from surveywaves.operators.survey import Survey
from surveywaves.spec import Band, SurveySpec, Wave, WaveFolder

__all__ = [
    "Band",
    "Layout",
    "Survey",
    "SurveySpec",
    "Wave",
    "WaveFolder",
    "resolve_layout",
]
