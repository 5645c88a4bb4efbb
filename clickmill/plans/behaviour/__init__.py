"""Visitor behaviour analytics: sessions, navigation paths and retention."""
