"""Lazy DataFrame operators the finance reports are composed of."""
