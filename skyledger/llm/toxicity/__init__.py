"""Toxic span detection and document scoring with a conditional random field (CRF)."""
