"""Publish a completed build's stored outputs to a fixed download location, without rebuilding them.

The ``manifest.json`` at the root of the download folder lists each product's files by relative
path. It is replaced atomically after the files are complete, so it is safe to read at any time.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from landweave.plans.nightly import STAGES, NightlyOutputs
from landweave.plans.publishing import publish_archives
from landweave.session import attach
from landweave.sources.folders import Folder
from landweave.sources.history_csv import export_history_csv
from landweave.sources.store import Publication

MANIFEST = "manifest.json"
LAYER_PRODUCTS = {f"{stage}_nightly": stage for stage in STAGES}
HISTORY_PRODUCT = "stats_history"
PRODUCTS = (*LAYER_PRODUCTS, HISTORY_PRODUCT)


def publish_downloads(
    spark: SparkSession,
    build_dir: str,
    downloads_dir: str,
    products: Sequence[str] = PRODUCTS,
) -> dict[str, Publication]:
    """Publish the layers in ``build_dir`` as zipped Shapefiles, and its history as a CSV of all 27 columns.

    Manifest entries for products not in ``products`` are preserved.
    """
    if unknown := set(products) - set(PRODUCTS):
        raise ValueError(f"Unknown products {sorted(unknown)}; choose from {PRODUCTS}")
    outputs = NightlyOutputs(attach(spark), build_dir)
    root = Folder(spark, downloads_dir)
    product_files = read_manifest(spark, downloads_dir)
    publications = {
        product: Publication(spark, f"{root.path}/{product}") for product in products
    }
    for product, publication in publications.items():
        if product == HISTORY_PRODUCT:
            publication.replace(partial(export_history_csv, outputs.history.read()))
        else:
            publish_archives(
                publication, outputs.layers[LAYER_PRODUCTS[product]].read(), product
            )
        folder = Folder(spark, publication.folder())
        product_files[product] = [
            f"{folder.path}/{name}".removeprefix(f"{root.path}/")
            for name in folder.names()
        ]
    root.update_text(MANIFEST, json.dumps({"products": product_files}, indent=1))
    return publications


def read_manifest(spark: SparkSession, downloads_dir: str) -> dict[str, list[str]]:
    """Return each product's file paths relative to ``downloads_dir``. Raise ValueError for an unrecognised manifest."""
    root = Folder(spark, downloads_dir)
    manifest = (
        json.loads(root.read_text(MANIFEST)) if root.has(MANIFEST) else {"products": {}}
    )
    if list(manifest) != ["products"]:
        raise ValueError(
            f"{root.path}/{MANIFEST} does not list downloads; choose another folder"
        )
    return manifest["products"]
