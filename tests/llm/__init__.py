"""Tests for the training data operators. All texts, people, credentials and chats are synthetic."""
