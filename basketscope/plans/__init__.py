"""The jobs: curation, the quarterly questions, area and district analyses, quality reports."""
