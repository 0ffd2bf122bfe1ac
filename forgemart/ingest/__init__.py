"""Repository selection and pagination for fetch runs."""
