"""Token alignment between two tokenizers, as needed for cross-tokenizer model distillation."""
