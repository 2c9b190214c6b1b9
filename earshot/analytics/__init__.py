"""Read-only analyses of devices, skills, users and the service."""
