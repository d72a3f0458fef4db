"""Readers and decoders for the service's inputs."""
