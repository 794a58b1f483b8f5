SELECT * FROM checkpoints
