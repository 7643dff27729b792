"""The service health dashboard and its panels."""
