"""Readers for the library's inputs: stored tables, storage trees and Delta logs."""
