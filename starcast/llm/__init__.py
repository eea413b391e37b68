"""Operators that prepare documents and chats for training language models."""
